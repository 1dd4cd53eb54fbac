"""Report downloads against a made-up API: resuming, completeness, replacing, and staying on one host."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.request
from email.message import Message

import pyarrow as pa
import pytest
from tarmac.sources.downloads import PAGES, PAGES_ARROW, follow, read_page, same_host

BASE = "https://api.example/v1"
DAY = dt.date(2020, 5, 1)
REQUESTS = "request_id bigint, site_id bigint, start_date date, end_date date, page_size int, requested_at timestamp_ntz"


def request(number, site, hour=0, days=0):
    return number, site, DAY, DAY + dt.timedelta(days), 50, dt.datetime(2020, 6, 1, hour)


def page(rows, link=None):
    links = [{"rel": "nextPage", "href": link}] if link else []
    return json.dumps({"Header": {"links": links}, "Rows": [{"Site Name": name, "Total Volume": 7} for name in rows]})


def fetcher(pages, failures):
    """Answers with ``pages``; a URL fails as often as ``failures`` says, and no URL is asked again once it answered."""

    def fetch(chains):
        def run(batches):
            for batch in batches:
                for chain in batch.to_pylist():
                    asked = set(chain["path"])

                    def ask(url, tries):
                        assert url not in asked
                        if tries < failures.get(url, 0):
                            return 503, None, None
                        asked.add(url)
                        return (200, pages[url], None) if url in pages else (404, None, None)

                    yield pa.RecordBatch.from_pylist(list(follow(chain, ask, BASE)), schema=PAGES_ARROW)

        return chains.mapInArrow(run, PAGES)

    return fetch


def names(reports):
    return sorted((r.site_id, (r.end_date - r.start_date).days, r.site_name, r.total_volume) for r in reports.collect())


WHOLE = [(10, 0, "a", "7"), (10, 0, "a", "7"), (10, 0, "b", "7"), (10, 1, "c", "7")]


class Served:
    """A transport over a dict."""

    def __init__(self, pages):
        self.pages = pages

    def __call__(self, url):
        return (200, self.pages[url], None) if url in self.pages else (None, None, "unreachable")


def test_odd_pages():
    assert read_page(None) == read_page("[]") == read_page("{") == read_page('{"Rows": {}}') == (None, None)
    rows, link = read_page('{"Header": {"links": [3, {"rel": "nextPage"}]}, "Rows": [null, {"Site Name": 1.50, "Avg mph": [1]}]}')
    assert rows[0] == {} and rows[1]["Site Name"] == "1.50" and link is None
    assert same_host("http://a.b:80/x", "http://A.b/") and not same_host("http://a.b:81/", "http://a.b/")
    assert not same_host("file:///a", "file:///b") and not same_host("http://[bad", "http://a.b")


class Redirects(urllib.request.HTTPSHandler):
    """Made-up answers without a network: each URL is sent on to the next one given, or answered."""

    def __init__(self, onward):
        super().__init__()
        self.onward, self.asked = onward, []

    def https_open(self, req):
        self.asked.append(req.full_url)
        headers = Message()
        code = 200
        if req.full_url in self.onward:
            code, headers["Location"] = 302, self.onward[req.full_url]
        answer = urllib.response.addinfourl(io.BytesIO(b"{}"), headers, req.full_url, code)
        answer.msg = "answer"
        return answer
