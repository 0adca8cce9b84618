"""Report rows rebuilt only where new pages touch them, and the pages each row depends on."""

import os

import pytest
from brute import prefix_first, url_key

from hiremap import jobs
from hiremap.operators.pages import page_index
from hiremap.plans.ranked import RankedRun
from hiremap.sources import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_page_uses_and_reasons_follow_each_company_s_walk(spark, data_root, name):
    d = os.path.join(data_root, name)
    store = {r.url_key: r for r in jobs.page_snapshot_latest(spark, d).collect()}
    live = lambda url: (key := url_key(url)) in store and store[key].live
    careers = {r.row_id: r for r in RankedRun(tables.startups(spark, d), jobs.load_index(spark, d), None).companies.collect()}
    want, reasons = set(), {}
    for row_id, c in careers.items():
        site, asked = prefix_first(c.website_url), []
        asked.append(("home", site))
        if live(site) and c.careers_source != "link":
            asked.append(("probe", site.rstrip("/") + "/careers"))
            if not live(site.rstrip("/") + "/careers"):
                asked.append(("probe", site.rstrip("/") + "/jobs"))
        asked += [("careers", c.careers_url), ("listing", c.listing_url)]
        if site and not c.postings:
            asked.append(("network", c.network_url))
        seen = {}
        for hop, url in asked:
            if url and url_key(url):
                seen.setdefault(url_key(url), hop)
        for key, hop in seen.items():
            page = store.get(key)
            want.add((row_id, key, hop, *((page.page_id, page.status, page.fetched_at) if page else (None, None, None))))
        if c.job_status == "Not Found":
            order = ["home", "probe", "careers", "listing", "network"]
            unanswered = [(order.index(hop), key, hop, "not_fetched" if key not in store else "fetch_failed") for key, hop in seen.items()
                          if key not in store or store[key].status is None or store[key].status >= 400 and store[key].status not in (404, 410)]
            first = min(unanswered, default=(0, None, None, "no_postings"))
            reasons[row_id] = ("no_site", None, None) if not site or not url_key(site) else (first[3], first[2], first[1])
    assert {tuple(r) for r in jobs.report_page_uses(spark, d).collect()} == want
    assert {r.row_id: (r.reason, r.hop, r.url_key) for r in jobs.not_found_reasons(spark, d).collect()} == reasons
