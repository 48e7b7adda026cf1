import json
import random
import uuid

from tapewright.plans import registry
from tapewright.queries import mapping
from tapewright.runtime import metadata_table
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.support import to_multiset, make_registry

ENTRY = '{"source": "a", "target": "b"}'
VALID_PAYLOAD = f'{{"mappings": [{ENTRY}]}}'

# Synthetic malformed requests that a lenient JSON parser would accept.
MALFORMED = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        '"text"',
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ],
    *[
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            "}",
            "]",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            ', "more": 1',
            ",",
            " // note",
        )
    ],
    VALID_PAYLOAD.replace("mappings", "Mappings"),
    VALID_PAYLOAD.replace("}]", "},]"),
    VALID_PAYLOAD.replace('"a"', '"line\nfeed"'),
    *[
        VALID_PAYLOAD.replace('"a"', value)
        for value in ("1", "true", "null", '["a"]', '{"x": 1}', "NaN")
    ],
    *[
        VALID_PAYLOAD.replace("]", f", {entry}]")
        for entry in ("null", '""', "7", "[]", '{"source": "a"}')
    ],
    *[f'{{"mappings": {value}}}' for value in (ENTRY, "null", '""', '"[]"')],
]
WELL_FORMED = [
    f" \n{VALID_PAYLOAD}\t",
    '{"mappings": []}',
    '{"note": 1, "note": {}, "mappings": [{"target": " \\u20ac", "x": null, "source": ""}]}',
    f'{{"mappings": [{ENTRY}, {ENTRY}, {{"source": "1", "target": "null"}}]}}',
]


def parse_rename_pairs(payload):
    try:
        entries = json.loads(payload)["mappings"]
        pairs = [(entry["source"], entry["target"]) for entry in entries]
    except (TypeError, KeyError, ValueError):
        return []
    return (
        pairs if all(isinstance(name, str) for pair in pairs for name in pair) else []
    )


def test_only_well_formed_requests_are_stored(spark, database):
    requests_df = metadata_table(spark, zip(MALFORMED + WELL_FORMED), "payload STRING")
    assert to_multiset(registry.store_requests(database, requests_df)) == to_multiset(
        zip(MALFORMED)
    )
    stored_df = registry.read_renames(database[registry.FIELD_MAPPINGS]).drop("id")
    assert to_multiset(stored_df) == to_multiset(
        [("a", "b")] * 3 + [("", " €"), ("1", "null")]
    )


def test_append_assigns_stable_uuids_and_preserves_existing_rows(spark, tmp_path):
    tables = generate_edge_case_tables()
    result_df = mapping.append_field_mappings(spark, write_snapshot(tmp_path, tables))
    assert to_multiset(result_df.filter("NOT is_new").drop("is_new")) == to_multiset(
        tables["field_mappings"]
    )
    requested_pairs = [
        pair
        for *_, payload in tables["mapping_requests"]
        for pair in parse_rename_pairs(payload)
    ]
    new_rows = result_df.filter("is_new").collect()
    assert to_multiset((row.source, row.target) for row in new_rows) == to_multiset(
        requested_pairs
    )
    assert all(str(uuid.UUID(row.id, version=4)) == row.id for row in new_rows)
    assert len({row.id for row in new_rows}) == len(requested_pairs) > 0
    assert to_multiset(result_df.filter("is_new")) == to_multiset(new_rows)


def test_table_mappings_round_trip(spark, database):
    special_char_pair = ('a "b"\\\n€', "x")
    simple_pair = ("c", "")
    schema = "raw_table STRING, internal_table STRING, source STRING, target STRING"
    renames_df = metadata_table(
        spark,
        [("r", "t", *pair) for pair in (simple_pair, special_char_pair, simple_pair)],
        schema,
    )
    registry.store_table_mappings(database, renames_df)
    stored_df = database[registry.SCHEMA_MAPPINGS]
    expected = [
        ("r", "t", 1, *special_char_pair, "registered"),
        ("r", "t", 2, *simple_pair, "unregistered"),
    ]
    assert to_multiset(
        registry.unpack_table_mappings(
            stored_df, make_registry(spark, special_char_pair)
        )
    ) == to_multiset(expected)


def test_rename_chain_resolution_matches_reference_traversal(spark):
    rng = random.Random(3)
    pairs = [(f"long{step}", f"long{step + 1}") for step in range(70)]
    pairs += [(f"ring{step}", f"ring{(step + 1) % 9}") for step in range(12)]
    pairs += [
        (f"n{node_id}", f"n{rng.randrange(70)}") for node_id in [*range(60), 1, 2, 3]
    ]
    targets_by_source = {}
    for source, target in pairs:
        if source != target:
            targets_by_source.setdefault(source, set()).add(target)

    def resolve_chain(name, visited=()):
        if name in visited:
            return "ring", None, None
        if name not in targets_by_source:
            return "resolved", name, len(visited)
        if len(targets_by_source[name]) > 1:
            return "conflict", None, None
        return resolve_chain(*targets_by_source[name], (*visited, name))

    duplicate_or_incomplete = [*pairs[:5], ("long70", ""), (None, "x")]
    resolved_df = registry.resolve_rename_chains(
        make_registry(spark, *pairs, *duplicate_or_incomplete)
    )
    assert to_multiset(resolved_df) == to_multiset(
        (source, *resolve_chain(source)) for source in targets_by_source
    )
