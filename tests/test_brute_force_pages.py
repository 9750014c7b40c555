"""Page jobs checked against an independent reading of every page's document tree."""

import datetime
import hashlib
import json
import math
import os
import re
import unicodedata
import urllib.parse
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from htmldom import collapse, parse

from estatelake.plans import crawl as C
from estatelake.plans import pages as P

CHALLENGE = "Verify you are human"


class Crawl:
    """Every page of one table set, with the rules of the page jobs in plain Python."""

    def __init__(self, base):
        self.pages = pq.read_table(os.path.join(base, "crawl_pages.parquet")).to_pylist()
        self.portal = {r["source"]: r for r in pq.read_table(os.path.join(base, "portal_config.parquet")).to_pylist()}
        self.rules = pq.read_table(os.path.join(base, "feature_rules.parquet")).to_pylist()
        self._doms = {}

    def dom(self, p):
        if p["page_id"] not in self._doms:
            self._doms[p["page_id"]] = parse(p["html"])
        return self._doms[p["page_id"]]

    def cards(self, p):
        cls = self.portal[p["source"]]["card_class"]
        return [n for n in self.dom(p).iter() if n.attrs.get("class") == cls]

    def usable_listing(self, p):
        return p["http_status"] == 200 and bool(p["html"]) and CHALLENGE not in p["html"] and bool(self.cards(p))

    def kept_pages(self):
        runs = defaultdict(list)
        for p in self.pages:
            if p["kind"] == "listing" and p["source"] in self.portal:
                runs[p["run_id"]].append(p)
        kept = []
        for ps in runs.values():
            ok = True
            for p in sorted(ps, key=lambda p: p["page_no"]):
                ok = ok and self.usable_listing(p)
                if ok and p["page_no"] <= self.portal[p["source"]]["max_pages"]:
                    kept.append(p)
        return kept

    def host(self, source):
        return re.match(r"^([a-z]+://[^/]+)", self.portal[source]["base_url"]).group(1)

    def listings(self):
        out = {}
        for p in self.kept_pages():
            pc = self.portal[p["source"]]
            no = 0
            for c in self.cards(p):
                a = c.find(lambda n: n.tag == "a")
                if a is None or not a.attrs.get("href"):
                    continue
                no += 1
                href = a.attrs["href"]
                url = href if href.startswith("http") else self.host(p["source"]) + href
                tail = url[url.rfind("-") + 1:]
                sid = tail[:tail.find(".html")] if ".html" in tail else None

                def field(cls, c=c):
                    n = c.find(lambda n: cls in n.classes())
                    return collapse(n.text()) if n is not None else ""
                out[(p["page_id"], no)] = dict(
                    run_id=p["run_id"], source=p["source"], source_id=sid, url=url, title=field(pc["title_class"]),
                    price_text=field(pc["price_class"]), location_text=field(pc["location_class"]),
                    is_vip=any("badge-vip" in n.classes() for n in c.iter()),
                    is_verified=any("icon-verified" in n.classes() for n in c.iter()))
        return out

    def usable_detail(self, p):
        if p["kind"] != "detail" or p["http_status"] != 200 or not p["html"]:
            return False
        return self.dom(p).find(lambda n: n.tag == "h1" and "title" in n.classes()) is not None

    def details(self):
        return [p for p in self.pages if self.usable_detail(p)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def crawl(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    c = Crawl(base)
    c.base = base
    return c


def test_crawlable_pages(spark, crawl):
    got = {r.page_id for r in P.crawlable_pages(spark, crawl.base).collect()}
    assert got == {p["page_id"] for p in crawl.kept_pages()}


def test_pages_to_listings(spark, crawl):
    got = {(r.page_id, r.card_no): {k: v for k, v in r.asDict().items() if k not in ("page_id", "card_no")}
           for r in P.pages_to_listings(spark, crawl.base).collect()}
    assert got == crawl.listings()


def test_enriched_and_unenriched_split_the_cards(spark, crawl):
    cards = crawl.listings()
    usable, fetched = defaultdict(list), set()
    for p in crawl.pages:
        if p["kind"] == "detail":
            fetched.add((p["source"], p["url"]))
            if crawl.usable_detail(p):
                usable[(p["source"], p["url"])].append(p)
    want_in, want_out = {}, {}
    for k, c in cards.items():
        found = usable.get((c["source"], c["url"]))
        if found:
            d = max(found, key=lambda p: (p["fetched_at"], p["page_id"]))
            title = collapse(crawl.dom(d).find(lambda n: n.tag == "h1").text())
            want_in[k] = (c["source"], c["source_id"], c["url"], d["page_id"], title)
        else:
            reason = "unusable" if (c["source"], c["url"]) in fetched else "never_fetched"
            want_out[k] = (c["source"], c["url"], reason)
    got_in = {(r.page_id, r.card_no): (r.source, r.source_id, r.url, r.detail_page_id, r.title)
              for r in P.enrich_listings(spark, crawl.base).collect()}
    got_out = {(r.page_id, r.card_no): (r.source, r.url, r.reason)
               for r in P.unenriched_listings(spark, crawl.base).collect()}
    assert got_in == want_in
    assert got_out == want_out


def _by_class(root, cls):
    return root.find(lambda n: cls in n.classes())


def test_page_metadata(spark, crawl):
    want = {}
    for p in crawl.details():
        meta = _by_class(crawl.dom(p), "meta")
        code = day = kind = None
        if meta is not None:
            t = unicodedata.normalize("NFC", meta.text())
            m = re.search(r"Mã tin:\s*(\S+)", t)
            code = m.group(1) if m else None
            m = re.search(r"Ngày đăng:\s*(\d{2})-(\d{2})-(\d{4})", t)
            if m:
                try:
                    day = datetime.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
                except ValueError:
                    day = None
            m = re.search(r"Loại tin:(.*)", t)
            kind = m.group(1).strip() if m else None
        want[p["page_id"]] = (code, day, kind)
    got = {r.page_id: (r.listing_code, r.posted_date, r.listing_class) for r in P.page_metadata(spark, crawl.base).collect()}
    assert got == want


def test_page_breadcrumbs(spark, crawl):
    want = {}
    for p in crawl.details():
        b = _by_class(crawl.dom(p), "breadcrumb")
        crumbs = [(a.text().strip(), a.attrs.get("href")) for a in b.iter() if a.tag == "a"] if b is not None else []
        deep = len(crumbs) >= 4
        want[p["page_id"]] = (crumbs, crumbs[-2][0] if deep else None, crumbs[-1][0] if deep else None)
    got = {r.page_id: ([(c.title, c.url) for c in r.crumbs or []], r.city, r.district)
           for r in P.page_breadcrumbs(spark, crawl.base).collect()}
    assert got == want


def test_page_contacts(spark, crawl):
    want = {}
    for p in crawl.details():
        root = crawl.dom(p)
        text = root.text(skip_scripts=True)
        tel = next((m for m in (re.search(r"tel:(\d+)", n.attrs.get("href", "")) for n in root.iter()) if m), None)
        phone = tel.group(1) if tel else None
        if phone is None:
            m = re.search(r"0\d{9,10}", text)
            phone = m.group(0) if m else None
        m = re.search(r"0\d+\*+", text)
        contact = _by_class(root, "contact")
        name_node = contact.find(lambda n: n.tag == "span" and "name" in n.classes()) if contact is not None else None
        name = name_node.text().strip() if name_node is not None else ""
        mail = _by_class(root, "email")
        user, domain = (mail.attrs.get("data-user"), mail.attrs.get("data-domain")) if mail is not None else (None, None)
        want[p["page_id"]] = (phone, m.group(0) if m else None, name or None,
                              f"{user}@{domain}" if user and domain else None,
                              hashlib.sha256(phone.encode()).hexdigest() if phone else None)
    got = {r.page_id: (r.phone, r.masked_phone, r.name, r.email, r.phone_hash)
           for r in P.page_contacts(spark, crawl.base).collect()}
    assert got == want


def _first_number(value):
    m = re.search(r"\d+(?:[.,]\d+)?", value)
    return float(m.group(0).replace(",", ".")) if m else None


def test_page_features(spark, crawl):
    want = {}
    for p in crawl.details():
        specs = _by_class(crawl.dom(p), "specs")
        pairs = []
        if specs is not None:
            if crawl.portal[p["source"]]["spec_style"] == "table":
                for tr in (n for n in specs.iter() if n.tag == "tr"):
                    th, td = tr.find(lambda n: n.tag == "th"), tr.find(lambda n: n.tag == "td")
                    if th is not None and td is not None:
                        pairs.append((th.text(), td.text()))
            else:
                for li in (n for n in specs.iter() if n.tag == "li"):
                    lab = li.find(lambda n: n.tag == "span" and "label" in n.classes())
                    val = li.find(lambda n: n.tag == "span" and "value" in n.classes())
                    if lab is not None and val is not None:
                        pairs.append((lab.text(), val.text()))
        raw, fields = {}, {}
        for label, value in pairs:
            label, value = label.strip(), value.strip()
            label = label[:-1] if label.endswith(":") else label
            if not label or not value:
                continue
            raw[label] = value
            hits = [r for r in crawl.rules if r["pattern"] in label.lower()]
            if hits:
                fields[min(hits, key=lambda r: (r["priority"], r["rule_id"]))["field"]] = value

        def num(f):
            return _first_number(fields[f]) if f in fields else None

        def whole(f):
            x = num(f)
            return None if x is None else int(math.floor(x))
        want[p["page_id"]] = (num("area"), whole("bedrooms"), whole("bathrooms"), whole("floors"), fields.get("direction"),
                              num("road_width"), num("frontage"), fields.get("property_id"), raw)
    got = {r.page_id: (r.area, r.bedrooms, r.bathrooms, r.floors, r.direction, r.road_width, r.frontage, r.property_id,
                       dict(r.features_raw or {})) for r in P.page_features(spark, crawl.base).collect()}
    assert got == want


def test_page_media(spark, crawl):
    want = {}
    for p in crawl.details():
        root, host = crawl.dom(p), crawl.host(p["source"])

        def tidy(links):
            out = []
            for u in links:
                u = u if u.startswith("http") else host + u
                if not u.endswith("blank.gif") and u not in out:
                    out.append(u)
            return out
        gallery = _by_class(root, "gallery")
        imgs = [n.attrs.get("data-src") or n.attrs.get("src") for n in gallery.iter() if n.tag == "img"] if gallery else []
        images = tidy([u for u in imgs if u is not None])
        videos = tidy([n.attrs["src"] for n in root.iter() if n.tag == "iframe" and "video" in n.classes() and "src" in n.attrs])
        want[p["page_id"]] = (images, videos, images[:3], len(images))
    got = {r.page_id: (list(r.images), list(r.videos), list(r.preview), r.n_images)
           for r in P.page_media(spark, crawl.base).collect()}
    assert got == want


def test_extraction_report(spark, crawl):
    cards = crawl.listings()
    want = {}
    for p in crawl.pages:
        c = want.setdefault(p["source"], Counter())
        blocked = bool(p["html"]) and CHALLENGE in p["html"]
        c["pages"] += 1
        c["listing_pages"] += p["kind"] == "listing"
        c["detail_pages"] += p["kind"] == "detail"
        c["blocked"] += blocked
        c["missing"] += not blocked and (p["http_status"] != 200 or not p["html"])
        c["empty"] += (p["kind"] == "listing" and p["http_status"] == 200 and bool(p["html"]) and not blocked
                       and p["source"] in crawl.portal and not crawl.cards(p))
    rows = {}
    for source, c in want.items():
        mine = [v for v in cards.values() if v["source"] == source]
        share = (lambda f: sum(v[f] == "" for v in mine) / len(mine)) if mine else (lambda f: None)
        rows[source] = (c["pages"], c["listing_pages"], c["detail_pages"], c["blocked"], c["missing"], c["empty"],
                        len(mine), share("title"), share("price_text"))
    got = {r.source: (r.pages, r.listing_pages, r.detail_pages, r.blocked, r.missing, r.empty, r.cards,
                      r.empty_title_share, r.empty_price_share) for r in P.extraction_report(spark, crawl.base).collect()}
    assert got == rows


def test_card_counts(spark, crawl):
    found, kept = Counter(), Counter(v["source"] for v in crawl.listings().values())
    for p in crawl.kept_pages():
        found[p["source"]] += len(crawl.cards(p))
    got = {r.source: (r.found, r.kept) for r in P.card_counts(spark, crawl.base).collect()}
    assert got == {s: (n, kept[s]) for s, n in found.items()}


def test_feature_fill_by_portal(spark, crawl):
    features = {r.page_id: r for r in P.page_features(spark, crawl.base).collect()}
    source = {p["page_id"]: p["source"] for p in crawl.details()}
    want = Counter()
    for page_id, row in features.items():
        for f in P.FEATURE_FIELDS:
            want[(source[page_id], f, "pages")] += 1
            want[(source[page_id], f, "found")] += getattr(row, f) is not None
    got = {(r.source, r.field): (r.pages, r.found, r.share) for r in P.feature_fill_by_portal(spark, crawl.base).collect()}
    assert set(got) == {(s, f) for s, f, _ in want}
    for (s, f), (pages, found, share) in got.items():
        assert (pages, found) == (want[(s, f, "pages")], want[(s, f, "found")])
        assert math.isclose(share, found / pages)


def test_union_sources_keeps_each_portals_place_shape(spark, crawl):
    cards = crawl.listings()
    got = {(r.page_id, r.card_no): r for r in C.union_sources(spark, crawl.base).collect()}
    assert set(got) == set(cards)
    for k, c in cards.items():
        r = got[k]
        if crawl.portal[c["source"]]["location_shape"] == "struct":
            parts = [p.strip() for p in c["location_text"].split(",")]
            assert r.location_text is None
            assert (r.district, r.city) == (parts[-2] if len(parts) >= 2 else None, parts[-1])
        else:
            assert (r.district, r.city, r.location_text) == (None, None, c["location_text"])


def test_page_coordinates_cascade(spark, crawl):
    num = r"(-?[0-9]+(?:\.[0-9]+)?)"

    def ok(lat, lon):
        return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180

    want = {}
    for p in crawl.details():
        root, html = crawl.dom(p), p["html"]
        found = []
        frame = root.find(lambda n: n.tag == "iframe" and ("map" in n.classes() or "map" in n.attrs.get("src", "")))
        if frame is not None:
            m = re.search(r"[?&]q=" + num + r"\s*,\s*" + num, urllib.parse.unquote(frame.attrs.get("src", "")))
            if m:
                found.append((float(m.group(1)), float(m.group(2)), "iframe_q"))
        link = root.find(lambda n: n.tag == "a" and re.search(r"@-?[0-9]", n.attrs.get("href", "")))
        if link is not None:
            m = re.search("@" + num + "," + num, link.attrs["href"])
            if m:
                found.append((float(m.group(1)), float(m.group(2)), "@pattern"))
        lat = root.find(lambda n: re.fullmatch(num, n.attrs.get("data-lat", "x")) is not None)
        lng = root.find(lambda n: re.fullmatch(num, n.attrs.get("data-lng", "x")) is not None)
        if lat is not None and lng is not None:
            found.append((float(lat.attrs["data-lat"]), float(lng.attrs["data-lng"]), "data_attr"))
        ld = root.find(lambda n: n.tag == "script" and n.attrs.get("type") == "application/ld+json")
        if ld is not None:
            try:
                doc = json.loads(ld.text())
                doc = doc[0] if isinstance(doc, list) else doc
                geo = doc.get("geo") or {}
                found.append((float(geo["latitude"]), float(geo["longitude"]), "json_ld"))
            except (ValueError, KeyError, TypeError, AttributeError, IndexError):
                pass
        m = re.search(r"([0-9]+)°\s*([0-9]+)['′]\s*([0-9]+(?:\.[0-9]+)?)[\"″]\s*([NS])\s*,?\s*"
                      r"([0-9]+)°\s*([0-9]+)['′]\s*([0-9]+(?:\.[0-9]+)?)[\"″]\s*([EW])", root.text(skip_scripts=True))
        if m:
            la = int(m.group(1)) + int(m.group(2)) / 60 + float(m.group(3)) / 3600
            lo = int(m.group(5)) + int(m.group(6)) / 60 + float(m.group(7)) / 3600
            found.append((-la if m.group(4) == "S" else la, -lo if m.group(8) == "W" else lo, "dms"))
        m = re.search(r"mapcenter\s*=\s*\[\s*" + num + r"\s*,\s*" + num + r"\s*\]", html)
        if m:
            found.append((float(m.group(2)), float(m.group(1)), "mapcenter"))
        first = next((f for f in found if ok(f[0], f[1])), (None, None, None))
        want[p["page_id"]] = first
    got = {r.page_id: (r.latitude, r.longitude, r.method) for r in P.page_coordinates(spark, crawl.base).collect()}
    assert set(got) == set(want)
    for k, (lat, lon, method) in want.items():
        g = got[k]
        assert g[2] == method, (k, g, want[k])
        if method is not None:
            assert math.isclose(g[0], lat, abs_tol=1e-9) and math.isclose(g[1], lon, abs_tol=1e-9), (k, g, want[k])
