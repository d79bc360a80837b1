"""Endpoint templates and heavy address ranges against brute-force versions on made-up rows."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict

from logwarden.plans.endpoints import endpoint_templates
from logwarden.plans.networks import heavy_address_ranges
from tests import builders as b
from tests.builders import at


def _templates(requests, max_values, min_share):
    """Template per path, growing all paths segment by segment to their ends."""
    rest = {path: path.split("/") for path in requests}
    done = {path: [] for path in requests}
    for depth in range(max(map(len, rest.values()))):
        groups = defaultdict(Counter)
        for path, n in requests.items():
            if depth < len(rest[path]):
                groups["/".join(done[path])][rest[path][depth]] += n
        for path in requests:
            if depth < len(rest[path]):
                values, segment = groups["/".join(done[path][:depth])], rest[path][depth]
                rare = len(values) > max_values and values[segment] < min_share * values.total()
                done[path].append("{}" if rare else segment)
    return {path: "/".join(parts) for path, parts in done.items()}


def test_templates_equal_brute_force(spark, tmp_path):
    draw = random.Random(9)
    shapes = ["/users/{}", "/users/{}/posts/{}", "/static/a{}.js", "/v1//health", "plain", "", "/users/me", "/users/me/posts/{}", "/deep/a/b/c/d/e/f", "/{}"]
    paths = [draw.choice(shapes).replace("{}", str(draw.randint(1, 40))) + draw.choice(["", "", "?q=/x/1"]) for _ in range(900)] + [None]
    rows = [(n, 1, "ip", "GET", path, draw.choice([200, 401, 403, 503, None]), 1, at()) for n, path in enumerate(paths)]
    found = endpoint_templates(b.api(spark, rows + rows[:50]), str(tmp_path / "t"), max_values=8, min_share=0.04)
    cut = [None if r[4] is None else r[4].split("?")[0] for r in rows]
    requests = Counter(path for path in cut if path is not None)
    template = _templates(requests, 8, 0.04)
    want = defaultdict(lambda: [0, set(), 0, 0])
    for path, row in zip(cut, rows):
        if path is not None:
            own = want[template[path]]
            own[0] += 1
            own[1].add(path)
            own[2] += row[5] in (401, 403)
            own[3] += row[5] == 503
    assert {tuple(r) for r in found.collect()} == {(t, n, len(p), denied, errors) for t, (n, p, denied, errors) in want.items()}
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).collect()} == set(template.items())
    assert "/users/{}/posts/{}" in want and "/users/me/posts/{}" in want


def test_ranges_equal_brute_force(spark):
    draw = random.Random(3)
    four = [f"10.{draw.choice([1, 2])}.{draw.randint(0, 3)}.{draw.randint(0, 9)}" for _ in range(200)] + ["10.9.9.9"] * 20
    six = [f"2001:db8:{draw.randint(0, 1)}:{draw.randint(0, 5)}::{draw.randint(1, 3):x}" for _ in range(100)]
    odd = ["2001:DB8:0:0:0:0:0:A", "2001:db8::a", "::ffff:10.1.1.1", "010.1.1.1", "10.1.1", "1.2.3.4 ", "", "fe80::1%eth0", None]
    addresses = four + six + odd * 8
    rows = [(n, 1, ip, "agent", "login", False, at()) for n, ip in enumerate(addresses)]
    others = [(9000, 1, "10.1.1.1", "agent", "login", True, at()), (9001, 1, "10.1.1.1", "agent", "LOGIN", False, at())]
    found = {tuple(r) for r in heavy_address_ranges(b.auth(spark, rows + rows[:40] + others), min_share=0.04).collect()}

    valid = []
    for text in addresses:
        try:
            valid.append(ipaddress.ip_address(text if text and "%" not in text else "no"))
        except ValueError:
            pass
    left, want = list(valid), set()
    for short, long in ((32, 128), (24, 64), (16, 48), (8, 32)):
        net = lambda ip: ipaddress.ip_network((ip, short if ip.version == 4 else long), strict=False)
        own, every = Counter(map(net, left)), Counter(map(net, valid))
        heavy = {n for n, times in own.items() if times >= 0.04 * len(valid)}
        want |= {(str(n), own[n], every[n]) for n in heavy}
        left = [ip for ip in left if net(ip) not in heavy]
    assert found == want and {"10.9.9.9/32", "2001:db8::a/128"} <= {r[0] for r in found}
    assert heavy_address_ranges(b.auth(spark, [])).count() == 0
