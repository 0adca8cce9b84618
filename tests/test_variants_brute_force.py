"""Detail-page postings, the long report and the presence statuses against
brute-force versions walking one company at a time."""

import os
import re

import pytest

from brute import Store, join, prefix_first, strip_first, url_key
from hiremap import jobs
from hiremap.profiles import (
    ATS_MARKERS, BASE_LOCATIONS, CAREERS_WORDS, CTA_PHRASES, DENIED_HREF_WORDS, INDEED_SEARCH_PREFIX,
    JOB_HREF_WORDS, LONG_ATS_MARKERS, LONG_CAREERS_WORDS,
)

POSTED = re.compile(r"Posted\s*\w+|\b202[4-5]\b", re.I)


def loc_re(words):
    return re.compile("(" + "|".join(words) + ")", re.I)


def wide_discovery(store, site, cta=CTA_PHRASES, probes=("/careers", "/jobs", "/join-us"), href_too=True):
    careers = None
    hk = url_key(site)
    if store.live(hk):
        for a in store.page(hk)["links"]:
            hit = any(w in a["text_tight"].lower() for w in CAREERS_WORDS)
            if href_too:
                hit = hit or any(w in a["href"].lower() for w in CAREERS_WORDS)
            if hit:
                careers = join(site, a["href"])
                if careers:
                    break
        if careers is None:
            for p in probes:
                c = site.rstrip("/") + p
                if store.live(url_key(c)):
                    careers = c
                    break
    if careers is None:
        return None, None
    listing = careers
    ck = url_key(careers)
    if store.live(ck):
        links = store.page(ck)["links"]
        found = None
        for a in links:
            if any(p in a["text_tight"].lower() for p in cta):
                found = join(careers, a["href"])
                if found:
                    break
        if found is None:
            for a in links:
                if any(m in a["href"].lower() for m in ATS_MARKERS):
                    found = join(careers, a["href"])
                    if found:
                        break
        listing = found or careers
    return careers, listing


def candidates(store, listing, denied=DENIED_HREF_WORDS):
    lk = url_key(listing)
    if not store.live(lk):
        return []
    out, seen = [], set()
    for a in store.page(lk)["links"]:
        h = a["href"].lower()
        if len(a["text_tight"]) < 9 or not any(w in h for w in JOB_HREF_WORDS) or any(d in h for d in denied):
            continue
        u = join(listing, a["href"])
        if u is None or u in seen:
            continue
        seen.add(u)
        out.append((u, a["text_tight"]))
    return out


def first(regex, text):
    m = regex.search(text)
    return m.group(0) if m else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def store(data_root, scale):
    return Store(os.path.join(data_root, scale))


def test_detail_jobs(spark, data_root, scale, store):
    both = loc_re(BASE_LOCATIONS + ("Sydney", "Melbourne"))
    base = loc_re(BASE_LOCATIONS)
    after, before = set(), set()
    for c in store.startups:
        site = strip_first(c["website_url"])
        if site is None:
            continue
        careers, listing = wide_discovery(store, site)
        if listing is None:
            continue
        cands = candidates(store, listing)
        slot = 0
        for u, t in cands:
            k = url_key(u)
            if store.live(k):
                slot += 1
                text = store.page(k)["text"]
                after.add((c["row_id"], slot, t, u, first(both, text), first(POSTED, text)))
                if slot == 3:
                    break
        slot = 0
        for u, t in cands[:3]:
            k = url_key(u)
            if store.live(k):
                slot += 1
                p = store.page(k)
                title = p["h1"] if p["h1"] is not None else "Not specified"
                before.add((c["row_id"], slot, title, u, first(base, p["text"])))
    d = os.path.join(data_root, scale)
    assert set(tuple(r) for r in jobs.detail_jobs(spark, d).collect()) == after
    assert set(tuple(r) for r in jobs.detail_jobs_cap_first(spark, d).collect()) == before


def test_long_report(spark, data_root, scale, store):
    expected = set()
    for c in store.startups:
        w = c["website_url"]
        if w is None:
            continue
        rows = []
        careers = None
        hk = url_key(w)
        if store.status(hk) == 200:
            for a in store.page(hk)["links"]:
                if any(x in a["href"].lower() for x in LONG_CAREERS_WORDS):
                    careers = join(w, a["href"])
                    if careers:
                        break
        if careers:
            ck = url_key(careers)
            if store.status(ck) == 200:
                p = store.page(ck)
                if any(m in careers for m in LONG_ATS_MARKERS):
                    for a in p["links"]:
                        if len(a["text_tight"]) > 5 and "job" in a["href"].lower():
                            u = join(careers, a["href"])
                            if u:
                                rows.append((a["text_tight"], u))
                        if len(rows) == 3:
                            break
                else:
                    rows = [(b, careers) for b in p["blocks"] if len(b) > 10][:3]
        if rows:
            for i, (t, u) in enumerate(rows, 1):
                expected.add((c["row_id"], i, c["startup"], t, "Not specified", u, "Career Page"))
        else:
            link = INDEED_SEARCH_PREFIX + (c["startup"] if c["startup"] is not None else "")
            expected.add((c["row_id"], 1, c["startup"], "Jobs on Indeed", "Check link", link, "Indeed"))
    got = [tuple(r) for r in jobs.long_report(spark, os.path.join(data_root, scale)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_presence_statuses(spark, data_root, scale, store):
    expected = {}
    for c in store.startups:
        site = prefix_first(c["website_url"])
        status = "No Jobs Found"
        if site is not None:
            careers, listing = wide_discovery(store, site)
            n = 0
            if listing is not None and store.live(url_key(listing)):
                seen = set()
                for a in store.page(url_key(listing))["links"]:
                    h = a["href"].lower()
                    if len(a["text_tight"]) < 6 or not any(w in h for w in JOB_HREF_WORDS + ("req",)):
                        continue
                    if any(d in h for d in DENIED_HREF_WORDS + ("terms", "login")):
                        continue
                    u = join(listing, a["href"])
                    if u is None or u in seen:
                        continue
                    seen.add(u)
                    n += 1
                    if n == 3:
                        break
            if n:
                status = "Job Found"
            else:
                m = re.search(r"://([^/?#]*)", site)
                slug = (m.group(1) if "://" in site else "").replace("www.", "").split(".")[0]
                if store.live(url_key(f"https://www.linkedin.example/company/{slug}/jobs/")):
                    status = "Jobs on LinkedIn"
        expected[c["row_id"]] = status
    got = {r.row_id: r.presence_status for r in jobs.classify_status(spark, os.path.join(data_root, scale)).collect()}
    assert got == expected
