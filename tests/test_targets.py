from collections import defaultdict
from datetime import timezone
from itertools import product

import pyarrow.parquet as pq
import pytest

from tapewright.functions.names import given_name
from tapewright.operators.incremental import LoadRule
from tapewright.operators.joins import expand_rows
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.plans import inference, models, targets
from tapewright.plans.onboarding import onboard_loan_tapes
from tapewright.plans.raw_rows import RawRows
from tapewright.plans.recipes import (
    KeyColumn,
    BuildSpec,
    SourceColumn,
    create_build_spec,
)
from tapewright.plans.renaming import MappedTables, MappingError
from tapewright.queries import mapping
from tapewright.runtime import metadata_table
from tapewright.schemas import (
    BORROWERS,
    CO_BORROWERS,
    FEES,
    LOAD_TIME,
    LOANS,
    PAYMENTS,
    RAW_TABLES,
)
from tapewright.sources.snapshot import Snapshot
from tests import brute_force
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.support import (
    utc_datetime,
    to_multiset,
    data_dir,
    deliver_files,
    make_registry,
)


def make_raw_table(spark, columns, rows):
    """Create a raw DataFrame from tuples of column values followed by the load year."""
    schema = (
        "".join(f"{column} STRING, " for column in columns.split())
        + f"{LOAD_TIME} TIMESTAMP"
    )
    return metadata_table(
        spark, [(*map(str, row[:-1]), utc_datetime(row[-1])) for row in rows], schema
    )


def stored_records(table):
    return pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet").to_pylist()


def build_expected_target(tables, column_mappings, schema):
    """Return each target column's source table and the expected rows from nested-loop joins."""
    base_table = min(
        column_mappings,
        key=lambda table: (-len(column_mappings[table].keys() & schema), table),
    )
    lookup_order = [base_table, *sorted(column_mappings)]
    source_tables = [
        next((t for t in lookup_order if c in column_mappings[t]), None) for c in schema
    ]
    join_tables = sorted(set(source_tables) - {base_table, None})
    records = {
        t: [dict(zip(RAW_TABLES[t], row)) for row in tables[t]] for t in RAW_TABLES
    }

    def get_loan_id(record):
        return brute_force.typed(record["loan_id"], "INT")

    rows = []
    for record in records[base_table]:
        matches = [
            [row for row in records[t] if get_loan_id(row) == get_loan_id(record)]
            or [{}]
            for t in join_tables
        ]
        for combination in product(*matches) if get_loan_id(record) is not None else ():
            record_by_table = {
                base_table: record,
                **dict(zip(join_tables, combination)),
            }
            raw_values = [
                t and record_by_table[t].get(column_mappings[t][c])
                for c, t in zip(schema, source_tables)
            ]
            rows.append(tuple(map(brute_force.typed, raw_values, schema.values())))
    return source_tables, rows


def test_mapped_target_load_matches_brute_force_and_is_idempotent(
    spark, tmp_path, database
):
    tables = generate_edge_case_tables()
    snapshot = Snapshot(spark, write_snapshot(tmp_path, tables))
    mapped = MappedTables(snapshot.raw_tables(), snapshot["field_mappings"])
    definitions = targets.read_definitions(snapshot["target_columns"])
    for _ in range(2):
        targets.load_targets(
            targets.plan_targets(mapped, definitions), mapped.tables, database
        )

    expected_summary = []
    for table, schema in definitions.items():
        source_tables, rows = build_expected_target(tables, mapped.suppliers, schema)
        assert list(map(given_name, database[table].schema)) == list(schema)
        assert to_multiset(database[table]) == to_multiset(rows)
        for column, source_table, values in zip(
            schema, source_tables, zip(*to_multiset(rows).elements())
        ):
            counts = len(values), values.count(None), len(set(values) - {None})
            expected_summary.append((table, column, source_table, *counts))
    assert to_multiset(
        mapping.build_mapped_targets(spark, str(tmp_path))
    ) == to_multiset(expected_summary)


def test_build_spec_with_pinned_column_reproduces_borrowers_model(spark):
    snapshot = Snapshot(spark, data_dir("sf0.001"))
    relationship = "relationship_to_borrower"
    spec = create_build_spec(
        MappedTables(snapshot.raw_tables(), make_registry(spark)),
        RAW_TABLES[BORROWERS],
        pinned={relationship: SourceColumn(CO_BORROWERS, relationship)},
        join_keys={CO_BORROWERS: KeyColumn("co_borrower_id", "UUID")},
    )
    model_df = expand_rows(models.borrowers(models.ModelInputs(RawRows(snapshot))))
    rebuilt_df = spec.rows(snapshot).fillna({relationship: ""})
    assert to_multiset(rebuilt_df) == to_multiset(model_df.dropna(subset="loan_id"))


def test_plan_targets_requires_definitions_and_raw_tables(spark):
    raw = {"t": make_raw_table(spark, "loan_id", [])}
    with pytest.raises(ValueError, match="no target definitions"):
        targets.plan_targets(MappedTables(raw, make_registry(spark)), {})
    with pytest.raises(ValueError, match="no raw tables"):
        targets.plan_targets(
            MappedTables({}, make_registry(spark)), {"target": {"loan_id": "INT"}}
        )


@pytest.mark.parametrize(
    ("pairs", "problem"),
    [
        ([("a", "x"), ("a", "y")], "conflict"),
        ([("a", "x"), ("x", "y")], "chain"),
        ([("b", "a")], "'b' loses 'a'"),
    ],
)
def test_mapping_errors_are_reported_by_default_and_raised_in_strict_mode(
    spark, pairs, problem
):
    raw = {"t": make_raw_table(spark, "a b", [(1, 2, 2024)])}
    assert problem in MappedTables(raw, make_registry(spark, *pairs)).problems[0]
    with pytest.raises(MappingError, match=problem):
        MappedTables(raw, make_registry(spark, *pairs), strict=True)


def test_later_loan_tape_replaces_only_matching_loans(spark, tmp_path, database):
    registry = make_registry(spark, ("No", "loan_id"), ("Kind", "product"))
    schema = {"loan_id": "INT", "product": "STRING"}
    table = RangePartitionedTable(database, "t", "loan_id")
    onboard_loan_tapes(
        deliver_files(spark, tmp_path / "1", {"a": "No,Kind\n1,x\n2,x\n"}),
        registry,
        schema,
        table,
    )
    later_delivery = deliver_files(
        spark, tmp_path / "2", {"b": "Fax,No\n5,02\n5,2\n", "cut": "No,Kind\n1"}
    )
    report = onboard_loan_tapes(later_delivery, registry, schema, table)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "x", "a"), (2, None, "b"), (2, None, "b")]
    )
    assert report.unmapped_headers == ["Fax"]
    assert to_multiset(report.refused) == to_multiset([("cut", "ragged_record")])


def test_infers_two_hop_joins_and_ignores_spurious_key_matches(spark, database):
    charges = [
        (f"0{n % 40}", n, "2024-01-05", "open", 2023 + n // 60) for n in range(90)
    ]
    accounts = [(n, f"B{n % 5}", "open", 2023) for n in range(40)] + [
        (3, "B0", "open", 2024)
    ]
    branches = [(f"B{n}", f"T{n}", "open", 2023) for n in range(5)]
    raw = {
        "fees": make_raw_table(spark, "acct fee charged_on state", charges),
        "more_fees": make_raw_table(
            spark, "number fee charged_on", [(3, 1000, "2025-01-05", 2025)]
        ),
        "accounts": make_raw_table(spark, "acct branch state", accounts),
        "branches": make_raw_table(spark, "branch town state", branches),
        "strangers": make_raw_table(
            spark, "acct town", [(n, "wrong", 2023) for n in range(39, 99)]
        ),
    }
    schema = {
        "acct": "INT",
        "fee": "INT",
        "charged_on": "DATE",
        "town": "STRING",
        "gap": "DATE",
    }
    mapped = MappedTables(raw, make_registry(spark, ("number", "acct")))
    inferred = inference.infer_targets(spark, mapped, {"t": schema})
    (primary_spec, secondary_spec), rule = inferred["t"]
    assert (primary_spec.base, secondary_spec.base, primary_spec.key_column) == (
        "fees",
        "more_fees",
        "acct",
    )
    join_path = ["fees.acct = accounts.acct", "accounts.branch = branches.branch"]
    assert list(map(str, primary_spec.path_to("branches"))) == join_path
    assert rule is LoadRule.REPLACE_BY_KEY

    for _ in range(2):
        targets.load_targets(inferred, raw, database)
    fees = [(n % 40, n) for n in range(90)] + [(3, 1000)]
    expected = [
        (acct, fee, "T0" if acct == 3 else f"T{acct % 5}", None) for acct, fee in fees
    ]
    assert to_multiset(database["t"].drop("charged_on")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("arrivals", "rule"),
    [
        ([(1, 2023), (1, 2023), (9, 2023), (10, 2024)], LoadRule.ABOVE_HIGHEST_KEY),
        (
            [(1, 2023), (9, 2023), (5, 2024), ("x", 2023), ("x", 2024)],
            LoadRule.NEW_KEYS_ONLY,
        ),
        ([(1, 2023), ("01", 2024), (2, 2024)], LoadRule.REPLACE_BY_KEY),
        ([(1, 2023), (2, 2023)], LoadRule.REPLACE_BY_KEY),
    ],
)
def test_infers_load_rule_from_key_arrival_history(spark, arrivals, rule):
    sources = {"id": SourceColumn("t", "id")}
    spec = BuildSpec({"id": "INT"}, "t", KeyColumn("id", "INT"), sources)
    assert (
        inference.infer_load_rule({"t": make_raw_table(spark, "id", arrivals)}, [spec])
        is rule
    )


def test_infers_loan_key_and_lender_specific_feeds(spark):
    summary = mapping.build_targets_inferred_joins(spark, data_dir("sf0.01")).collect()
    assert {row.key_column for row in summary} == {"loan_id"}
    feeds = {row.base_table for row in summary if row.target_table == "loan_payments"}
    assert feeds == {"payment_history", "south_remit_daily"}
    join_paths = {
        row.join_path for row in summary if row.target_table == "secured_assets"
    }
    assert join_paths == {None, "collateral_details.loan_id = loan_master_data.loan_id"}
    join_paths = {row.join_path for row in summary if row.target_table == "loan_terms"}
    assert join_paths == {None, "north_loan_tape.LoanNo = loan_master_data.loan_id"}


@pytest.mark.parametrize(("n_lettered", "n_others"), [(4, 300), (6, 50)])
def test_key_cast_failures_are_quarantined_not_dropped(
    spark, new_database, n_lettered, n_others
):
    ids = [f"A-{n}" if n < n_lettered else str(n) for n in range(100)]
    raw = {
        "terms": make_raw_table(
            spark, "id amount rate", [(key, 1.5, 2.5, 2023) for key in ids]
        ),
        "notes": make_raw_table(
            spark, "id note", [(10 + n % 50, "x", 2023) for n in range(n_others)]
        ),
    }
    value_schema = {"amount": "DOUBLE", "rate": "DOUBLE", "note": "STRING"}
    key_schemas = {"text": {"id": "STRING"}, "number": {"id": "INT"}, "none": {}}
    schemas = {
        table: key_schema | value_schema for table, key_schema in key_schemas.items()
    }
    inferred = inference.infer_targets(
        spark, MappedTables(raw, make_registry(spark)), schemas
    )
    cleansed_db = new_database()
    audit_db = new_database()
    targets.load_targets(inferred, raw, cleansed_db)

    quarantine_counts = targets.quarantine_invalid_key_rows(inferred, raw, audit_db)
    assert quarantine_counts == {"text": 0, "number": n_lettered, "none": 0}
    assert to_multiset(audit_db["number_set_aside"].select("key_text")) == to_multiset(
        zip(ids[:n_lettered])
    )
    assert to_multiset(cleansed_db["text"].select("id")) == to_multiset(zip(ids))
    for table, n in quarantine_counts.items():
        assert to_multiset(cleansed_db[table].select("note")) == {
            ("x",): 50,
            (None,): 50 - n,
        }


def test_tables_sharing_a_key_join_directly_despite_low_overlap(spark, database):
    """Loans 8 and 9 exist in the tape and master tables but have no payments to join through."""
    raw = {
        "tape": make_raw_table(
            spark, "id rate fee", [(n, 0.5, 1.5, 2023) for n in range(10)]
        ),
        "master": make_raw_table(
            spark, "id town", [(n, f"T{n}", 2023) for n in range(6, 30)]
        ),
        "payments": make_raw_table(
            spark, "id", [(n, 2023) for n in range(30) if n not in (8, 9)]
        ),
    }
    schema = {"id": "INT", "rate": "DOUBLE", "fee": "DOUBLE", "town": "STRING"}
    inferred = inference.infer_targets(
        spark, MappedTables(raw, make_registry(spark)), {"t": schema}
    )
    targets.load_targets(inferred, raw, database)
    expected_df = (
        raw["tape"].join(raw["master"], "id", "left").selectExpr("int(id)", "town")
    )
    assert to_multiset(database["t"].select("id", "town")) == to_multiset(expected_df)


def test_infers_joins_from_fees_to_loans_and_agents_via_accounts(spark):
    summary_df = mapping.build_servicer_targets_inferred(spark, data_dir("sf0.001"))
    fee_income = {
        row.target_column: row for row in summary_df.collect() if row[0] == "fee_income"
    }
    path_prefix = (
        "servicer_fees.account_no = servicer_accounts.account_no, servicer_accounts."
    )
    assert (
        fee_income["product"].join_path
        == path_prefix + "loan_id = loan_master_data.loan_id"
    )
    assert (
        fee_income["team"].join_path
        == path_prefix + "agent_id = servicer_agents.agent_id"
    )
    has_key = [bool(fee["account_no"]) for fee in stored_records(FEES)]
    counts = fee_income["team"].n_rows, fee_income["team"].n_set_aside
    assert counts == (has_key.count(True), has_key.count(False))


def test_loading_existing_targets_preserves_schemas_and_unmatched_loans(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    snapshot = Snapshot(spark, write_snapshot(tmp_path, tables))
    column_mappings = MappedTables(
        snapshot.raw_tables(), snapshot["field_mappings"]
    ).suppliers
    initial_batch = {
        t: [row for row in tables[t] if row[-1] < utc_datetime(2024)]
        for t in RAW_TABLES
    }
    later_batch = {
        t: [row for row in tables[t] if row[-1] >= utc_datetime(2024)]
        for t in RAW_TABLES
    }

    expected = []
    for table, schema in targets.read_definitions(snapshot["target_columns"]).items():
        old_rows, new_rows = (
            build_expected_target(batch, column_mappings, schema)[1]
            for batch in (initial_batch, later_batch)
        )
        retained_rows = []
        if "loan_id" in schema:
            key_index = list(schema).index("loan_id")
            retained_rows = [
                row
                for row in old_rows
                if row[key_index] not in {new_row[key_index] for new_row in new_rows}
            ]
            assert retained_rows
        for position, (column, values) in enumerate(
            zip(schema, zip(*to_multiset(retained_rows + new_rows).elements())), 1
        ):
            counts = (
                len(values),
                len(retained_rows),
                values.count(None),
                len(set(values) - {None}),
            )
            expected.append((table, column, position, schema[column], *counts))
    assert to_multiset(
        mapping.fill_existing_targets(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_loading_existing_targets_requires_both_databases(spark, database):
    for db_names in (database.name, "absent"), ("absent", database.name):
        with pytest.raises(ValueError, match="no database 'absent'"):
            targets.load_existing_targets(spark, *db_names)


def test_pinned_columns_match_brute_force(spark):
    def get_left_join_matches(left_row, right_rows, join_key, key_type):
        key_value = brute_force.typed(left_row[join_key], key_type)
        matches = [
            right_row
            for right_row in right_rows
            if brute_force.typed(right_row[join_key], key_type) == key_value
        ]
        return matches if matches and key_value is not None else [{}]

    base_columns = "borrower_id co_borrower_id loan_id first_name last_name dob income credit_score".split()
    loans = stored_records(LOANS)
    co_borrowers = stored_records(CO_BORROWERS)
    expected = []
    for row in stored_records(BORROWERS):
        for loan in get_left_join_matches(row, loans, "loan_id", "INT"):
            for co_borrower in get_left_join_matches(
                row, co_borrowers, "co_borrower_id", "UUID"
            ):
                joined_values = co_borrower.get(
                    "relationship_to_borrower"
                ) or "", loan.get("loan_type")
                raw_values = [*map(row.get, base_columns), *joined_values]
                data_types = mapping.BORROWER_PARTNERS.values()
                expected.append(tuple(map(brute_force.typed, raw_values, data_types)))
    actual_df = mapping.build_target_pinned_columns(spark, data_dir("sf0.001"))
    assert to_multiset(actual_df) == to_multiset(
        row for row in expected if row[2] is not None
    )


def test_string_key_targets_match_brute_force_full_refresh(spark):
    raw_columns = {
        "account_fees": ("charged_on fee_kind fee_amount", "service_tier"),
        "agent_caseloads": (
            "boarded_on boarded_balance service_tier",
            "team fax_number",
        ),
    }
    definitions = targets.read_definitions(
        Snapshot(spark, data_dir("sf0.001"))["servicer_targets"]
    )

    def is_before_cutoff(row):
        return row[LOAD_TIME].replace(tzinfo=timezone.utc) < utc_datetime(2024, 12)

    expected = []
    for target, (*tables, join_key, amount_column) in mapping.TEXT_KEY_TARGETS.items():
        schema, join_sides = definitions[target], (defaultdict(list), defaultdict(list))
        for table, rows_by_key in zip(tables, join_sides):
            for row in stored_records(table):
                rows_by_key[brute_force.typed(row[join_key], schema[join_key])].append(
                    row
                )
        for key_value in filter(None, join_sides[0]):
            left_rows, right_rows = join_sides[0][key_value], join_sides[1][key_value]
            cells = [
                (
                    column,
                    brute_force.typed(row.get(column), schema.get(column, "STRING")),
                )
                for pair in product(left_rows, right_rows or [{}])
                for row, columns in zip(pair, raw_columns[target])
                for column in columns.split()
            ]
            has_new_rows = not all(map(is_before_cutoff, left_rows + right_rows))
            n_before = sum(map(is_before_cutoff, left_rows)) * max(
                sum(map(is_before_cutoff, right_rows)), 1
            )
            n_after = len(left_rows) * max(len(right_rows), 1)
            n_null = sum(cell is None for _, cell in cells)
            total = sum(cell or 0 for column, cell in cells if column == amount_column)
            expected.append(
                (target, key_value, has_new_rows, n_before, n_after, n_null, total)
            )
    assert to_multiset(
        mapping.load_text_key_targets(spark, data_dir("sf0.001"))
    ) == to_multiset(expected)


def test_loan_tape_onboarding_supports_string_keys(spark, tmp_path, database):
    table = RangePartitionedTable(database, "t", "ref")
    schema = {"ref": "STRING", "n": "INT"}
    for name, csv_text in {
        "a": "ref,n\nA-7,1\n007,1\n7,1\n,1\n",
        "b": "ref,n\n7,2\n",
    }.items():
        onboard_loan_tapes(
            deliver_files(spark, tmp_path / name, {name: csv_text}),
            make_registry(spark),
            schema,
            table,
        )
    assert to_multiset(table.read()) == to_multiset(
        [("A-7", 1, "a"), ("007", 1, "a"), ("7", 2, "b")]
    )


def test_inventory_includes_column_added_to_source_files(spark, tmp_path):
    snapshot_dir = write_snapshot(tmp_path, generate_edge_case_tables())
    path = tmp_path / f"{PAYMENTS}.parquet"
    payments = pq.read_table(path)
    pq.write_table(payments.add_column(1, "fee", payments["loan_id"]), path)
    assert ("raw", PAYMENTS, 2, "fee", "string") in to_multiset(
        mapping.table_definitions(spark, snapshot_dir)
    )
    assert ("fee",) in to_multiset(mapping.distinct_column_names(spark, snapshot_dir))
