"""The ranked report against a brute-force, one-company-at-a-time version.

The brute-force version below walks the roster in a plain Python loop, reading
stored pages from a dict, which is how the report is defined; the Spark job
must give the same cells for every company of a real table set.
"""

import os
import re
from datetime import datetime
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from hiremap import jobs
from hiremap.functions.html import read_page
from hiremap.profiles import (
    ATS_MARKERS, CAREERS_WORDS, DEFAULT_NETWORK_BASE, DENIED_TITLES, JOB_HREF_WORDS, RANKED_LOCATIONS,
)

LOC = re.compile("(" + "|".join(RANKED_LOCATIONS) + ")", re.I)


def url_key(u):
    if u is None:
        return None
    u = u.strip().split("#", 1)[0]
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?]*)(.*)$", u, re.S)
    if not m or m.group(1).lower() not in ("http", "https"):
        return None
    tail = m.group(3)
    tail = "/" if tail == "" else ("/" + tail if tail.startswith("?") else tail)
    return m.group(1).lower() + "://" + m.group(2).lower() + tail


def join(base, href):
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def clean(w):
    if w is None or not w.strip():
        return None
    return w if w.startswith("http") else "https://" + w.strip()


def brute_force_report(data_dir, pages=None):
    if pages is None:
        pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pylist()
    snap = {}
    for p in pages:
        k = url_key(p["url"])
        if k is None:
            continue
        if k not in snap or (p["fetched_at"], p["page_id"]) > (snap[k]["fetched_at"], snap[k]["page_id"]):
            snap[k] = p
    parsed = {}

    def live(k):
        return k in snap and snap[k]["status"] is not None and snap[k]["status"] < 400

    def links(k):
        if k not in parsed:
            html = snap[k]["html"]
            parsed[k] = read_page(html)["links"] if html is not None else []
        return parsed[k]

    pins = {p["name_key"]: p for p in pq.read_table(os.path.join(data_dir, "pins.parquet")).to_pylist()}
    month = datetime(2025, 12, 15).strftime("%B %Y")
    out = {}
    for c in pq.read_table(os.path.join(data_dir, "startups.parquet")).to_pylist():
        site = clean(c["website_url"])
        careers = listing = None
        jobs_ = []
        if site:
            hk = url_key(site)
            if live(hk):
                for a in links(hk):
                    if any(w in a["text_tight"].lower() for w in CAREERS_WORDS):
                        careers = join(site, a["href"])
                        if careers:
                            break
                if careers is None:
                    for p in ("/careers", "/jobs"):
                        cand = site.rstrip("/") + p
                        if live(url_key(cand)):
                            careers = cand
                            break
        if careers:
            listing = careers
            ck = url_key(careers)
            if live(ck):
                for a in links(ck):
                    if any(m in a["href"].lower() for m in ATS_MARKERS):
                        r = join(careers, a["href"])
                        if r:
                            listing = r
                            break
            lk = url_key(listing)
            if live(lk):
                seen = set()
                for a in links(lk):
                    raw = a["text_spaced"]
                    if len(raw) < 6 or any(d in raw.lower() for d in DENIED_TITLES):
                        continue
                    if not any(w in a["href"].lower() for w in JOB_HREF_WORDS + ("req",)):
                        continue
                    r = join(listing, a["href"])
                    if r is None or r in seen:
                        continue
                    seen.add(r)
                    m = LOC.search(raw)
                    loc = m.group(0) if m else None
                    title = raw.replace(loc, "").strip(" -–,") if loc else raw
                    jobs_.append((r, title, loc))
                    if len(jobs_) == 3:
                        break
        if not jobs_ and site:
            m = re.search(r"://([^/?#]*)", site)
            host = m.group(1) if "://" in site else ""
            slug = host.replace("www.", "").split(".")[0]
            nk = url_key(f"{DEFAULT_NETWORK_BASE}/company/{slug}/jobs/")
            if live(nk):
                for a in links(nk):
                    t = a["text_tight"]
                    if "/jobs/view/" in a["href"] and len(t) >= 6 and not any(d in t.lower() for d in DENIED_TITLES):
                        r = join(DEFAULT_NETWORK_BASE, a["href"])
                        if r:
                            jobs_.append((r, t, None))
                    if len(jobs_) == 3:
                        break
        n, located = len(jobs_), sum(1 for j in jobs_ if j[2] is not None)
        if n == 3 and located == 3:
            rank = 2
        elif n == 2 and located == 2:
            rank = 3
        elif n == 1 and located == 1:
            rank = 4
        elif n == 3:
            rank = 5
        elif n >= 1:
            rank = 6
        else:
            rank = 7 if careers else 8
        key = c["startup"].strip().lower() if c["startup"] is not None else None
        pin = pins.get(key)
        if pin is not None and not (pin["only_with_jobs"] and n == 0):
            rank = pin["rank"]
        row = [c["row_id"], c["startup"], c["website_url"], careers, listing if careers else None]
        for i in range(3):
            if i < n:
                u, t, l = jobs_[i]
                row += [u, t, l if l is not None else "Not Mentioned", month]
            else:
                row += [None, None, None, None]
        row += ["Found" if n else "Not Found", rank]
        out[c["row_id"]] = tuple(row)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ranked_report_matches_brute_force(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    expected = brute_force_report(data_dir)
    got = {r.row_id: tuple(r) for r in jobs.ranked_report(spark, data_dir).collect()}
    assert set(got) == set(expected)
    bad = [k for k in expected if got[k] != expected[k]]
    assert not bad, [(expected[k], got[k]) for k in bad[:3]]


def test_report_is_ordered_by_rank_then_row(spark, sf0001):
    rows = jobs.ranked_report(spark, sf0001).collect()
    keys = [(r["rank"], r.row_id) for r in rows]
    assert keys == sorted(keys)


def test_odd_tables_match_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else \
        os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd table set beside the scale folders")
    expected = brute_force_report(data_dir)
    got = {r.row_id: tuple(r) for r in jobs.ranked_report(spark, data_dir).collect()}
    bad = [k for k in expected if got.get(k) != expected[k]]
    assert not bad, [(expected[k], got.get(k)) for k in bad[:3]]
