"""The link-graph jobs against brute-force walks over stored pages."""

import os
import re
from collections import Counter, defaultdict

import pytest

from brute import Store, join, prefix_first, url_key
from hiremap import jobs


def host(u):
    u = u.strip()
    if "://" not in u:
        return None
    return re.search(r"://([^/?#:]*)", u, re.S).group(1).lower()


@pytest.fixture(scope="module")
def store(data_root):
    return Store(os.path.join(data_root, "sf0.01"))


def test_site_reachability(spark, data_root, store):
    expected = set()
    for c in store.startups:
        site = prefix_first(c["website_url"])
        home = url_key(site) if site else None
        if home is None or not store.live(home):
            continue
        depth = {home: 0}
        frontier = [home]
        for d in range(1, 5):
            nxt = []
            for k in frontier:
                base = store.snap[k]["url"]
                for a in store.page(k)["links"]:
                    r = join(base, a["href"])
                    t = url_key(r) if r else None
                    if t and t not in depth and store.live(t) and host(t) == host(home):
                        depth[t] = d
                        nxt.append(t)
            frontier = nxt
        expected |= {(c["row_id"], k, d) for k, d in depth.items()}
    got = {tuple(r) for r in jobs.site_reachability(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == expected


def test_host_link_graph(spark, data_root, store):
    links, pages = Counter(), defaultdict(set)
    for k, p in store.snap.items():
        if not store.live(k):
            continue
        src = host(p["url"])
        for a in store.page(k)["links"]:
            r = join(p["url"], a["href"])
            if r is None or not re.match(r"(?i)^https?://", r):
                continue
            dst = host(r)
            if dst != src:
                links[(src, dst)] += 1
                pages[(src, dst)].add(k)
    expected = {(s, d, n, len(pages[(s, d)])) for (s, d), n in links.items()}
    got = {tuple(r) for r in jobs.host_link_graph(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == expected
