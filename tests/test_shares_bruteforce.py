"""Share-rule queries compared with a plain-Python evaluation of the same rules on the sf0.01 tables."""

import json
import math
from collections import defaultdict

import pytest

from rollfold.jobs import shares
from tests.support import duck

NUM = (int, float)


def is_num(x):
    return isinstance(x, NUM) and not isinstance(x, bool)


def tiered(rule, v):
    if is_num(rule):
        return float(rule)
    if isinstance(rule, list) and rule and isinstance(rule[0], dict):
        for t in rule:
            if not isinstance(t, dict):
                continue
            lo, up = t.get("RANGE_LOWER"), t.get("RANGE_UPPER")
            if not is_num(lo) or lo > v:
                continue
            if up is None or (is_num(up) and (up == 0 or up > v)):
                s = t.get("REVENUE_SHARE")
                return float(s) if is_num(s) else None
        return None
    return None


def keyed(rule, country):
    if is_num(rule):
        return float(rule)
    if not isinstance(rule, dict):
        return None
    k = country.upper() if country is not None else None
    if k is not None and k in rule and rule[k] is not None:
        return float(rule[k]) if is_num(rule[k]) else None
    if "(Others)" in rule:
        return None
    o = rule.get("(OTHERS)")
    return float(o) if is_num(o) else None


def device(rule, dev):
    if is_num(rule):
        return float(rule)
    if not isinstance(rule, (list, dict)):
        return None
    elems = list(rule) if isinstance(rule, list) else list(rule.values())

    def find(key):
        for e in elems:
            if isinstance(e, dict) and isinstance(e.get(key), list) and e[key] and is_num(e[key][0]):
                return float(e[key][0])
        return None

    d = dev.lower() if dev is not None else None
    if d in ("phone", "smart phones"):
        d = "mobile"
    hit = find(d) if d is not None else None
    if not hit:
        other = find("other")
        if other is not None:
            return other
    return hit


def by_shape(rule, v, country):
    if is_num(rule):
        return float(rule)
    if isinstance(rule, list) and rule and isinstance(rule[0], dict):
        return tiered(rule, v)
    if isinstance(rule, dict):
        return keyed(rule, country)
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    import os
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def pairs(folder):
    sf = folder
    rules = duck(sf, "SELECT rule_id, product_line_id, network_name_id, rule FROM share_rules WHERE rule IS NOT NULL")
    rev = duck(sf, "SELECT CAST(data_ts AS DATE), product_line_id, network_name_id, country_code, device_type, "
                   "gross_revenue FROM revenue_daily")
    by_key = defaultdict(list)
    for rid, pl, net, text in rules:
        by_key[(pl, net)].append((rid, json.loads(text)))
    out = []
    for d, pl, net, country, dev, g in rev:
        for rid, rule in by_key.get((pl, net), []):
            out.append((rid, rule, d, pl, net, country, dev, g))
    return out


def per_rule(pairs, fn):
    acc = defaultdict(lambda: [0, 0, None])
    for rid, rule, d, pl, net, country, dev, g in pairs:
        s = fn(rule, g, country, dev)
        a = acc[rid]
        a[0] += 1
        if s is None:
            a[1] += 1
        else:
            a[2] = (a[2] or 0.0) + g * s
    return {k: tuple(v) for k, v in acc.items()}


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("job,fn", [
    (shares.share_tiered_apply, lambda r, g, c, d: tiered(r, g)),
    (shares.share_keyed_by_country, lambda r, g, c, d: keyed(r, c)),
    (shares.share_by_device, lambda r, g, c, d: device(r, d)),
])
def test_per_rule_shares(spark, folder, pairs, job, fn):
    sf = folder
    want = per_rule(pairs, fn)
    got = {r[0]: (r[1], r[2], r[3]) for r in job(spark, sf).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2], k
        assert close(got[k][2], want[k][2]), (k, got[k], want[k])


def test_partner_share_daily(spark, folder, pairs):
    sf = folder
    acc = defaultdict(lambda: [0.0, None, set()])
    for rid, rule, d, pl, net, country, dev, g in pairs:
        a = acc[(d, pl, net)]
        a[0] += g
        s = by_shape(rule, g, country)
        if s is not None:
            a[1] = (a[1] or 0.0) + g * s
        a[2].add(rid)
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in shares.partner_share_daily(spark, sf).collect()}
    assert set(got) == set(acc)
    for k, (rev, pay, rules) in acc.items():
        assert close(got[k][0], rev) and close(got[k][1], pay) and got[k][2] == len(rules)


def shape_of(text):
    if text is None:
        return "empty", True
    r = json.loads(text)
    if r is None:
        return "empty", True
    if is_num(r):
        return "number", False
    if isinstance(r, str):
        return "text", True
    if isinstance(r, list) and r and isinstance(r[0], dict) and "RANGE_LOWER" in r[0]:
        return "tiers", False
    listy = lambda e: isinstance(e, dict) and any(isinstance(v, list) for v in e.values())
    if isinstance(r, list) and r and all(listy(e) for e in r):
        return "device", False
    if isinstance(r, dict) and r and (all(listy(e) for e in r.values()) or all(isinstance(v, list) for v in r.values())):
        return "device", False
    if isinstance(r, dict):
        dead = "(Others)" in r and not any(is_num(v) for k, v in r.items() if k not in ("(Others)", "(OTHERS)"))
        return "keyed", dead
    return "other", True


def test_share_rule_audit(spark, folder):
    sf = folder
    want = {rid: shape_of(text) for rid, text in duck(sf, "SELECT rule_id, rule FROM share_rules")}
    got = {r[0]: (r[1], r[2]) for r in shares.share_rule_audit(spark, sf).collect()}
    assert got == want


def share_of(rule, value, country, dev):
    """The share by the rule's shape, told apart as the audit does."""
    lists = lambda e: isinstance(e, dict) and any(isinstance(x, list) for x in e.values())
    items = rule if isinstance(rule, list) else list(rule.values()) if isinstance(rule, dict) else []
    if isinstance(rule, list) and rule and isinstance(rule[0], dict) and "RANGE_LOWER" in rule[0]:
        return tiered(rule, value)
    if items and (all(map(lists, items)) or isinstance(rule, dict) and all(isinstance(x, list) for x in items)):
        return device(rule, dev)
    return keyed(rule, country) if isinstance(rule, dict) or is_num(rule) else None


def test_settlement_uses_the_rule_in_force(spark, folder):
    rules = defaultdict(list)
    for rid, pl, net, since, text in duck(folder, "SELECT rule_id, product_line_id, network_name_id, valid_from, rule FROM share_rules"):
        rules[pl, net].append((since, rid, json.loads(text) if text is not None else None))
    want = defaultdict(lambda: [0.0, 0.0, 0.0, set()])
    for ts, pl, net, country, dev, g in duck(folder, "SELECT data_ts, product_line_id, network_name_id, country_code, device_type, "
                                                     "gross_revenue FROM revenue_daily"):
        valid = [r for r in rules.get((pl, net), []) if r[0] <= ts]
        _, rid, rule = max(valid, key=lambda r: r[:2]) if valid else (None, None, None)
        s, row = share_of(rule, g, country, dev), want[ts.date().replace(day=1), pl, net]
        row[0] += g
        row[1] += g * s if s is not None else 0
        row[2] += g if s is None else 0
        row[3] |= {rid} if s is not None else set()
    got = {tuple(r[:3]): tuple(r[3:]) for r in shares.partner_settlement_monthly(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (revenue, payout, uncovered, used) in want.items():
        assert got[k] == (pytest.approx(revenue, abs=1e-6), pytest.approx(payout, abs=1e-6), pytest.approx(uncovered, abs=1e-6), len(used))
