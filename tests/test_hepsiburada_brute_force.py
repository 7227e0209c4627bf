"""HepsiBurada ingest against a plain-Python crawl over the same captured pages."""

import html
import json
import math
import re
from datetime import date

import pandas as pd
import pytest

from yorumflow.plans import ingest as I
from yorumflow.sources.tables import CaptureTables


def _usable(responses):
    best = {}
    for r in responses.itertuples(index=False):
        if r.status == 200 and ((r.capture_id, r.url) not in best or r.attempt < best[(r.capture_id, r.url)].attempt):
            best[(r.capture_id, r.url)] = r
    return best


def _doc(page):
    if page is None or page.body is None:
        return None
    try:
        d = json.loads(html.unescape(re.sub(r"<[^>]*>", "", page.body)))
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return None if v is None else str(v)


def _age(birth, as_of):
    if birth is None:
        return "NE"
    head = birth[:4].strip()
    return str(as_of.year - int(head)) if re.fullmatch(r"[+-]?\d+", head) else None


def _votes(reactions, key):
    if reactions is None:
        return "NE"
    return _text(reactions[key]) if key in reactions else "0"


def _day(key):
    try:
        return str(date.fromisoformat(key)) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", key) else None
    except ValueError:
        return None


def brute_force(root, capture_id, cutoff, listing_url, review_url):
    responses = pd.read_parquet(f"{root}/responses.parquet")
    captures = pd.read_parquet(f"{root}/captures.parquet").drop_duplicates("capture_id")
    usable = _usable(responses[responses.capture_id == capture_id])
    as_of = captures[captures.capture_id == capture_id].iloc[0].as_of
    first = _doc(usable.get((capture_id, f"{listing_url}&page=1")))
    if not first:
        return []
    total = first.get("totalProductCount") or 0
    n_pages = math.ceil(total / min(first["pageSize"], total)) if total > 0 else 0
    out = []
    for page_no in range(1, n_pages + 1):
        lp = _doc(usable.get((capture_id, f"{listing_url}&page={page_no}")))
        if not lp:
            continue
        k = min(lp["pageSize"], lp["totalProductCount"] - (page_no - 1) * lp["pageSize"])
        for prod in (lp.get("products") or [])[:max(k, 0)]:
            for var in prod.get("variantList") or []:
                color = ((var.get("properties") or {}).get("Renk") or {}).get("displayValue") or "NE"
                count = prod.get("customerReviewCount") or 0
                for off in range(0, 10 * math.ceil(count / 10), 10):
                    url = f"{review_url}{var['sku']}&from={off}&size=10&sortField=createdAt"
                    d = _doc(usable.get((capture_id, url)))
                    if not d:
                        continue
                    items = (((d.get("data") or {}).get("approvedUserContent") or {})
                             .get("approvedUserContentList") or [])
                    for pos, e in enumerate(items[:min(d.get("currentItemCount") or 0, len(items))]):
                        if e.get("createdAt") is None:
                            continue
                        key = e["createdAt"][:10]
                        if not key > cutoff:
                            break
                        cust = e.get("customer") or {}
                        order = e.get("order")
                        out.append((
                            (e.get("product") or {}).get("name"), "n/a",
                            f"{cust.get('name')} {cust.get('surname')}", key,
                            (e.get("review") or {}).get("content") if e.get("contentType") == 1 else "NE",
                            _votes(e.get("reactions"), "clap"), _votes(e.get("reactions"), "thumbsdown"),
                            _text(e.get("star")), _age(cust.get("birthDate"), as_of),
                            "NE" if order is None else order.get("merchantName"), _text(e.get("isPurchaseVerified")),
                            color, "NE" if order is None else order.get("shippingAddressCity"),
                            _text(prod.get("customerReviewRating")), (e.get("product") or {}).get("url"),
                            "HepsiBurada", capture_id, url, pos, key, _day(key)))
    return sorted(map(repr, out))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_hepsiburada_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    t = CaptureTables(spark, root)
    conf = t.sources.where("source = 'HepsiBurada'").first()
    cuts = {r.source: r.cutoff for r in I.load_cutoffs(t.cutoffs, t.sources).collect()}
    for cap in t.captures.where("source = 'HepsiBurada'").collect():
        got = I.ingest_capture(t, cap.capture_id).records.collect()
        got = sorted(repr(tuple(str(v) if k == "review_date" and v is not None else v
                                for k, v in r.asDict().items())) for r in got)
        want = brute_force(root, cap.capture_id, str(cuts["HepsiBurada"]), conf.listing_url, conf.review_url)
        assert got == want
