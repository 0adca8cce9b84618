"""Brute-force building blocks for tests: stored pages in a dict, read one
document at a time, links resolved with urljoin, companies walked in a loop."""

import os
import re
from urllib.parse import urljoin

import pyarrow.parquet as pq

from hiremap.functions.html import read_page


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


def prefix_first(w):
    if w is None or not w.strip():
        return None
    return w if w.startswith("http") else "https://" + w.strip()


def strip_first(w):
    if w is None or not w.strip():
        return None
    w = w.strip()
    return w if w.startswith("http") else "https://" + w


class Store:
    def __init__(self, data_dir):
        self.snap = {}
        for p in pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pylist():
            k = url_key(p["url"])
            if k is None:
                continue
            if k not in self.snap or (p["fetched_at"], p["page_id"]) > (self.snap[k]["fetched_at"], self.snap[k]["page_id"]):
                self.snap[k] = p
        self.parsed = {}
        self.startups = pq.read_table(os.path.join(data_dir, "startups.parquet")).to_pylist()

    def live(self, k):
        return k in self.snap and self.snap[k]["status"] is not None and self.snap[k]["status"] < 400

    def status(self, k):
        return self.snap[k]["status"] if k in self.snap else None

    def page(self, k):
        if k not in self.parsed:
            html = self.snap[k]["html"]
            self.parsed[k] = read_page(html or "", True, True, True, True) if html is not None else \
                {"links": [], "text": "", "h1": None, "blocks": []}
        return self.parsed[k]
