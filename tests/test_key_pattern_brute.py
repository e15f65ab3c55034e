"""Key-pattern extraction agrees with a plain-Python reading of every stored body."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

from casaflux.functions.vocab import EXACT_KEY_RULES, KEY_PATTERN_RULES
from casaflux.operators.flatten import extract_by_key_pattern, listing_objects
from casaflux.operators.responses import dedupe_responses
from casaflux.plans.crawl import responses


def _rule(key: str):
    for rule in KEY_PATTERN_RULES:
        if (key == rule) if rule in EXACT_KEY_RULES else (rule in key):
            return rule
    return None


def _norm(value):
    if value is None:
        return None
    try:
        return ("n", Decimal(value))
    except (InvalidOperation, TypeError):
        pass
    try:
        parsed = json.loads(value)
        if isinstance(parsed, (dict, list)):
            return ("j", json.dumps(parsed, sort_keys=True))
    except ValueError:
        pass
    return ("s", value)


def _expected(pages):
    out = {}
    for p in pages:
        if p.status != 200 or not p.body or not p.body.rstrip().endswith("}"):
            continue
        try:
            doc = json.loads(p.body, object_pairs_hook=list)
        except ValueError:
            continue
        tabs = dict(doc).get("explore_tabs") if isinstance(doc, list) else None
        if not isinstance(tabs, list):
            continue
        for t, tab in enumerate(tabs):
            sections = dict(tab).get("sections") if isinstance(tab, list) else None
            for s, sec in enumerate(sections if isinstance(sections, list) else []):
                items = dict(sec).get("listings") if isinstance(sec, list) else None
                for i, item in enumerate(items if isinstance(items, list) else []):
                    listing = dict(item).get("listing") if isinstance(item, list) else None
                    if not isinstance(listing, list):
                        continue
                    for key, value in listing:
                        rule = _rule(key)
                        if rule is None:
                            continue
                        text = value if isinstance(value, str) or value is None else json.dumps(
                            value if not isinstance(value, list) else dict(value))
                        out[(p.run_id, p.region, p.items_offset, t, s, i, rule)] = (key, _norm(text))
    return out


def test_matches_brute_force(spark, odd):
    pages = dedupe_responses(responses(spark, odd))
    want = _expected(pages.collect())
    got = {(r.run_id, r.region, r.items_offset, r.tab_pos, r.section_pos, r.item_pos, r.field): (r.source_key, _norm(r.value))
           for r in extract_by_key_pattern(listing_objects(pages)).collect()}
    assert set(got) == set(want)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
