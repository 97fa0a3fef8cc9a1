"""Files: vector CSV round trips with awkward words, the legacy form, layout
CSV in both forms, and a small MediaWiki dump."""

from __future__ import annotations

import bz2
import os
import tempfile

# Made-up words that need quoting, plus look-alikes of null and NaN.
ODD_WORDS = ["plain", "a,b", 'say "hi"', "line\nbreak", "cr\rword", "", "null", "NaN", " padded "]


DUMP = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/">
  <siteinfo><sitename>Test</sitename></siteinfo>
  <page><title>King</title><ns>0</ns><id>1</id><revision><id>9</id><timestamp>2014-09-03T10:00:00Z</timestamp><text xml:space="preserve">A '''king''' is a [[monarch|ruler]].{{cite|{{x}}}}</text></revision></page>
  <page><title>Blank</title><ns>0</ns><id>2</id><revision><id>9</id><timestamp>2014-09-03T10:00:01Z</timestamp><text xml:space="preserve" /></revision></page>
  <page><title>Kings &amp; queens</title><ns>0</ns><id>3</id><redirect title="King" /><revision><id>9</id><timestamp>2014-09-03T10:00:02Z</timestamp><text xml:space="preserve">  #REDIRECT [[King]] &lt;x&gt;
</text></revision></page>
</mediawiki>
"""


def test_crawl_index_ingest(spark):
    import json

    from wordspace.plans.corpora import ingest_crawl_index
    rows = [  # made-up index records
        {"capture_id": 1, "url": "https://EN.Example.org.:443/a", "capture_ts": "20260214083135", "status": "200",
         "mime": "application/xhtml+xml", "filename": "f1", "length": 5, "offset": 0, "urlkey": "k"},
        {"capture_id": 1, "url": "https://EN.Example.org.:443/a", "capture_ts": "20260214083135", "status": "200",
         "mime": "application/xhtml+xml", "filename": "f1", "length": 5, "offset": 0, "urlkey": "k"},
        {"capture_id": 2, "url": "http://[bad/x", "capture_ts": "20260214083135", "status": "404", "mime": "text/html",
         "filename": "f2", "length": 1, "offset": 1, "urlkey": "k"},
        {"capture_id": 3, "url": "http://ok.test/", "capture_ts": "2026021", "status": "-", "mime": "unk",
         "filename": "f3", "length": 1, "offset": 1, "urlkey": "k"},
        {"capture_id": 4, "url": "http://ok.test/", "capture_ts": "20260230120000", "status": "-", "mime": "unk",
         "filename": "f3", "length": 1, "offset": 1, "urlkey": "k"},
        {"capture_id": 5, "url": "http://ok.test/p", "capture_ts": "20260201000000", "status": "-", "mime": None,
         "filename": "f3", "length": 1, "offset": 2, "urlkey": "k", "languages": "nld,eng"},
    ]
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "index.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(r) for r in rows) + "\n")
    out = ingest_crawl_index(spark, d, d + "/out")
    got = {r.capture_id: r for r in out.collect()}
    assert sorted(got) == [1, 5]
    assert got[1].host == "en.example.org" and got[1].is_html and got[1].http_status == 200
    assert str(got[1].capture_time) == "2026-02-14 08:31:35"
    assert got[5].http_status is None and got[5].is_html is False and got[5].languages == "nld,eng"
    bad = {r.capture_id: r.problem for r in spark.read.parquet(d + "/out/quarantine").collect()}
    assert bad == {2: "bad_host", 3: "bad_capture_ts", 4: "bad_capture_ts"}
