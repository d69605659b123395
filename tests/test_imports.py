"""Tests for loading, reloading and bootstrapping invoices."""

from __future__ import annotations

import csv
from datetime import timedelta
from pathlib import Path

import pytest

from tallyworks import plans
from tallyworks.domain import UploadPolicy
from tallyworks.errors import IncompleteOutputError, JobError, NoInputError
from tallyworks.operators import ingest
from tallyworks.plans.imports.steps import migrate_legacy_invoices
from tallyworks.sources import csv_files
from tallyworks.sources.csv_files import CLASSIFIED_INVOICE_COLUMNS
from tallyworks.sources.warehouse import Transaction, Warehouse
from tests.support.checks import (
    assert_same_rows,
    count_transaction_rows_read,
    count_scanned_rows,
    failing,
    lookup,
    rows,
    settings,
)
from tests.support.tables import (
    EXTRACTION_DATE,
    FRI,
    MON,
    THU,
    WED,
    fill_defaults,
    export_row,
    read_table,
)

NEXT_EXTRACTION_DATE = EXTRACTION_DATE + timedelta(days=7)
DAY = timedelta(days=1)


def test_classifies_work_types_and_reversals(spark, tables):
    cases = [
        ({"document_type": "1H"}, (2, "1H", 0)),
        (
            {"document_type": "1H", "supplier_number": "77.0", "amount": 1},
            (1, "1H-CSV", 1),
        ),
        (
            {"document_type": "KR", "supplier_number": 88, "reference": " UP-1"},
            (1, "KR", 0),
        ),
        (
            {"document_type": "KR", "supplier_number": 88, "reference": "up-1"},
            (0, "KR", 0),
        ),
        (
            {"document_type": "KR", "vendor_name": "Big ACME Ltd", "amount": 0},
            (1, "KR", 0),
        ),
        ({"document_type": "KG", "amount": 10}, (0, "KG", 0)),
    ]
    data = tables(
        erp_rows=[export_row(company_code="K2", **fields) for fields, _ in cases]
    )
    classified = plans.classify_invoices(spark, data, UploadPolicy((), ("Acme",)))
    actual = rows(classified, "row_id", "is_csv", "document_type", "is_reversal")
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_full_export_is_filtered_to_its_week_and_partial_export_keeps_its_dates(
    spark, tables
):
    later_date = NEXT_EXTRACTION_DATE + 7 * DAY
    entry_dates = {
        EXTRACTION_DATE: (FRI - DAY, EXTRACTION_DATE),
        NEXT_EXTRACTION_DATE: (FRI, WED),
        later_date: ("soon", None),
    }
    data = tables(
        erp_rows=[
            export_row(day=d, entry_date=e)
            for d, days in entry_dates.items()
            for e in days
        ]
    )
    ledger = rows(
        plans.import_ledger(spark, data), "week_end", "week_start", "total_rows"
    )
    assert ledger == [
        (WED, FRI, 1),
        (THU, FRI, 0),
        (later_date - DAY, NEXT_EXTRACTION_DATE, 0),
    ]


def test_selects_latest_or_given_extraction_date(spark, tables, out):
    data = tables(
        erp_rows=[
            export_row("SYS-A"),
            export_row("UK"),
            export_row("SYS-C", NEXT_EXTRACTION_DATE),
        ]
    )
    assert rows(plans.extract_select(spark, data, latest=True), "source_system") == [
        ("SYS-C",)
    ]
    assert plans.extract_select(spark, data, out, EXTRACTION_DATE).count() == 2
    missing = Warehouse(spark, out).read("missing_systems")
    assert rows(missing, "source_system") == [("SYS-B",), ("SYS-C",), ("SYS-D",)]


def test_only_rebuild_drops_extractions_without_source_files(spark, tables, out):
    first, second = (
        tables(erp_rows=[export_row(day=d, entry_date=MON)])
        for d in (EXTRACTION_DATE, NEXT_EXTRACTION_DATE)
    )
    plans.load_extractions(spark, first, out)
    assert plans.load_extractions(spark, second, out).count() == 2
    rebuilt = plans.load_extractions(spark, second, out, rebuild=True)
    ledger = Warehouse(spark, out).read("import_ledger")
    assert (
        rows(rebuilt, "extraction_date")
        == rows(ledger, "extraction_date")
        == [(NEXT_EXTRACTION_DATE,)]
    )


def test_in_place_load_preserves_existing_extractions(spark, tables):
    data = tables(
        invoices=[{}],
        erp_rows=[export_row(day=NEXT_EXTRACTION_DATE, entry_date="soon")],
    )
    assert rows(plans.load_extractions(spark, data, data), "extraction_date") == [
        (EXTRACTION_DATE,)
    ]
    assert rows(plans.all_weeks(spark, data), "extraction_date") == [
        (EXTRACTION_DATE,),
        (NEXT_EXTRACTION_DATE,),
    ]


def test_load_scans_rows_once_to_list_files_and_once_to_parse(
    spark, tables, monkeypatch
):
    data = tables(erp_rows=[export_row(entry_date=MON)] * 10)
    rows_read = count_scanned_rows(monkeypatch, spark, "erp_rows")
    plans.load_extractions(spark, data)
    assert rows_read.value == 2 * 10


def test_counts_total_and_exclusive_upload_rule_hits(spark, tables):
    documents = [
        {"supplier_number": 77, "document_type": "1H"},
        {"supplier_number": 77, "vendor_name": "ACME 12"},
        {"supplier_number": 88, "reference": " UP-1"},
        {"supplier_number": 88, "vendor_name": "not acme 3"},
    ]
    data = tables(
        erp_rows=[export_row(company_code="K2", **fields) for fields in documents]
    )
    hits = plans.upload_rule_hits(
        spark, data, UploadPolicy(("DEAD", "DEAD"), (r"^acme \d+",))
    )
    assert rows(hits) == [
        ("session", None, None, "DEAD", 0, 0, 0),
        ("supplier", "K2", "77", None, 2, 1, 1),
        ("supplier", "K2", "88", "UP-", 1, 1, 0),
        ("vendor", None, None, r"^acme \d+", 1, 0, 0),
    ]


def test_reconciles_stored_ledger_with_stored_invoices(spark, tables, out):
    later_date = NEXT_EXTRACTION_DATE + 7 * DAY
    warehouse = Warehouse(
        spark, out, tables(invoices=[{}, {"extraction_date": NEXT_EXTRACTION_DATE}])
    )
    migrate_legacy_invoices(warehouse)
    updated_invoices = [
        {},
        *[{"extraction_date": NEXT_EXTRACTION_DATE}] * 2,
        {"extraction_date": later_date, "amount": None},
    ]
    with warehouse.transaction() as tx:
        tx.replace(
            "invoices",
            Warehouse(spark, tables(invoices=updated_invoices)).read("invoices"),
        )
    reconciliation = plans.check_ledger(spark, out)
    assert rows(
        reconciliation, "extraction_date", "total_amount", "status", "is_latest"
    ) == [
        (EXTRACTION_DATE, -1, "match", False),
        (NEXT_EXTRACTION_DATE, -2, "differs", True),
        (later_date, None, "no_ledger", False),
    ]


def test_load_raises_without_usable_files(spark, tables):
    with pytest.raises(NoInputError):
        plans.load_extractions(
            spark, tables(erp_rows=[export_row(folder="incoming/old")])
        )


class TestReload:
    STORED = (
        {"source_system": "UK"},
        {"extraction_date": NEXT_EXTRACTION_DATE, "original_team_member": "Cy"},
    )

    def held(self, summary):
        return rows(
            summary, "extraction_date", "source_system", "team_member", "reassigned"
        )

    def test_incoming_files_overwrite_only_their_date_partition(
        self, spark, tables, out
    ):
        archived = export_row(folder="archive/2025/07", entry_date=MON)
        data = tables(
            invoices=self.STORED,
            erp_rows=[archived, export_row(user_id="bo", entry_date=MON)],
        )
        expected = [
            (EXTRACTION_DATE, "SYS-B", "Bo", 0),
            (NEXT_EXTRACTION_DATE, "SYS-A", "Ada", 1),
        ]
        assert self.held(plans.reload_extraction(spark, data, out)) == expected
        partitions_before = set(Warehouse(spark, out).folders("invoices"))
        assert self.held(plans.reload_extraction(spark, data, out)) == expected
        warehouse = Warehouse(spark, out)
        (unchanged_partition,) = partitions_before & set(warehouse.folders("invoices"))
        assert unchanged_partition.endswith(str(NEXT_EXTRACTION_DATE))
        systems = lookup(warehouse.read("import_ledger"), "extraction_date", "systems")
        assert systems == {EXTRACTION_DATE: "SYS-B", NEXT_EXTRACTION_DATE: "SYS-A"}

    def test_preserves_findings_for_other_dates(self, spark, tables, out):
        data = tables(
            erp_rows=[
                export_row(day=d, document_type="??")
                for d in (EXTRACTION_DATE, NEXT_EXTRACTION_DATE)
            ]
        )
        plans.load_extractions(spark, data, out)
        plans.reload_extraction(
            spark, tables(erp_rows=[export_row(document_type="KR")]), out
        )
        warehouse = Warehouse(spark, out)
        assert rows(warehouse.read("unknown_doc_types")) == [
            (NEXT_EXTRACTION_DATE, "??", 1)
        ]
        assert warehouse.read("missing_systems").count() == 8

    def test_selects_latest_extraction_date(self, spark, tables):
        data = tables(
            erp_rows=[
                export_row(day=day, entry_date=MON)
                for day in (NEXT_EXTRACTION_DATE, EXTRACTION_DATE)
            ]
        )
        reloaded = plans.reload_extraction(spark, data, latest=True)
        assert self.held(reloaded) == [(NEXT_EXTRACTION_DATE, "SYS-B", "Ada", 0)]

    def test_file_without_team_rows_clears_date_partition(self, spark, tables, out):
        data = tables(
            invoices=self.STORED, erp_rows=[export_row(user_id="GUEST", entry_date=MON)]
        )
        assert self.held(plans.reload_extraction(spark, data, out)) == [
            (NEXT_EXTRACTION_DATE, "SYS-A", "Ada", 1)
        ]
        assert Warehouse(spark, out).read("import_ledger").count() == 1

    def test_date_without_files_is_reported_and_preserved(self, spark, tables, out):
        assert (
            plans.reload_extraction(spark, tables(invoices=self.STORED), out).count()
            == 2
        )
        assert Warehouse(spark, out).report("import")["without_files"] == str(
            EXTRACTION_DATE
        )

    def test_failure_preserves_existing_extraction(
        self, spark, tables, out, monkeypatch
    ):
        data = tables(invoices=self.STORED, erp_rows=[export_row(entry_date=MON)])
        monkeypatch.setattr(ingest, "ledger", failing)
        with pytest.raises(OSError):
            plans.reload_extraction(spark, data, out)
        stored = Warehouse(spark, out).read("invoices", [EXTRACTION_DATE])
        assert rows(stored, "source_system") == [("UK",)]


def test_strict_archive_plan_filters_by_date_and_rejects_unimported_dates(
    spark, tables
):
    data = tables(
        erp_rows=[
            export_row(),
            export_row(day=NEXT_EXTRACTION_DATE),
            export_row(day=MON, user_id="GUEST"),
        ]
    )
    plan = plans.archive_plan(
        spark, data, extraction_date=NEXT_EXTRACTION_DATE, strict=True
    )
    assert rows(plan) == [
        ("SYS-B_11_07_2025.xlsx", NEXT_EXTRACTION_DATE, "archive/2025/07", False)
    ]
    with pytest.raises(JobError, match="has not been imported"):
        plans.archive_plan(spark, data, extraction_date=MON, strict=True)


class TestBootstrap:
    # Synthetic edge-case strings that CSV readers and writers often corrupt.
    TRICKY = ' a |a\r\nb|a\rb|\n|""|"|a\\|\\"|#x|007|\x00z|\x00"|null'.split("|")

    def write(
        self, folder: Path, invoices, columns=CLASSIFIED_INVOICE_COLUMNS, **dialect
    ) -> str:
        with (folder / "invoices.csv").open("w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
            writer.writeheader()
            writer.writerows(invoices)
        return str(folder / "invoices.csv")

    @pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    @pytest.mark.parametrize("ending", ["\n", "\r\n"])
    @pytest.mark.parametrize("last", ["is_reversal", "vendor_name"])
    def test_csv_round_trip_preserves_values(
        self, spark, awkward, tmp_path, out, last, ending, quoting
    ):
        edge_cases = fill_defaults(
            "invoices", [{"vendor_name": text} for text in self.TRICKY]
        )
        invoices = read_table(awkward, "invoices") + edge_cases
        columns = sorted(CLASSIFIED_INVOICE_COLUMNS, key=last.__eq__)
        path = self.write(
            tmp_path, invoices, columns, lineterminator=ending, quoting=quoting
        )
        expected = [
            [
                None if row[column] == "" else row[column]
                for column in CLASSIFIED_INVOICE_COLUMNS
            ]
            for row in invoices
        ]
        assert_same_rows(plans.bootstrap_invoices(spark, path, out).collect(), expected)
        row_counts = lookup(
            Warehouse(spark, out).read("import_ledger"), "extraction_date", "total_rows"
        )
        assert sum(row_counts.values()) == len(invoices)

    def test_only_valid_input_overwrites_existing_table(self, spark, tmp_path, out):
        invoices = fill_defaults("invoices", [{}, {}])
        plans.bootstrap_invoices(spark, self.write(tmp_path, invoices), out)
        with pytest.raises(NoInputError):
            plans.bootstrap_invoices(spark, self.write(tmp_path, []), out)
        with pytest.raises(JobError, match="malformed record in invoices.csv"):
            plans.bootstrap_invoices(
                spark, self.write(tmp_path, [invoices[0] | {"amount": "x"}]), out
            )
        renamed_columns = [
            c.replace("country", "region") for c in CLASSIFIED_INVOICE_COLUMNS
        ]
        with pytest.raises(JobError, match="headings: ..country.. .region"):
            plans.bootstrap_invoices(
                spark, self.write(tmp_path, invoices, renamed_columns), out
            )
        assert Warehouse(spark, out).read("invoices").count() == 2
        assert (
            plans.bootstrap_invoices(
                spark, self.write(tmp_path, invoices[:1]), out
            ).count()
            == 1
        )

    def test_computes_ledger_and_stored_row_count_in_one_scan(
        self, spark, tmp_path, out, monkeypatch
    ):
        undated = {"extraction_date": None, "source_system": None}
        invoices = fill_defaults(
            "invoices",
            [{}, {}, {"extraction_date": NEXT_EXTRACTION_DATE}, undated, undated],
        )
        rows_read = count_transaction_rows_read(monkeypatch, spark, "invoices")
        plans.bootstrap_invoices(spark, self.write(tmp_path, invoices), out)
        warehouse = Warehouse(spark, out)
        row_counts = lookup(
            warehouse.read("import_ledger"), "extraction_date", "total_rows"
        )
        assert row_counts == {None: 2, EXTRACTION_DATE: 2, NEXT_EXTRACTION_DATE: 1}
        assert warehouse.report("import") == {"stored_rows": 5, "rebuild": True}
        assert rows_read.value == 5

    def test_incomplete_table_is_not_committed(self, spark, tmp_path, out, monkeypatch):
        original_read = Transaction.read
        monkeypatch.setattr(
            Transaction, "read", lambda tx, name: original_read(tx, name).limit(1)
        )
        path = self.write(tmp_path, fill_defaults("invoices", [{}, {}]))
        with pytest.raises(
            IncompleteOutputError, match="2 invoices were given but 1 stored"
        ):
            plans.bootstrap_invoices(spark, path, out)
        assert not Warehouse(spark, out).holds("invoices")

    def test_ledger_failure_reports_original_error(
        self, spark, tmp_path, out, monkeypatch
    ):
        build_ledger = ingest.ledger_of_classified
        failing_predicate = "assert_true(total_rows < 0, 'torn') IS NULL"
        monkeypatch.setattr(
            ingest,
            "ledger_of_classified",
            lambda df: build_ledger(df).filter(failing_predicate),
        )
        with pytest.raises(JobError, match="torn"):
            plans.bootstrap_invoices(
                spark, self.write(tmp_path, fill_defaults("invoices", [{}])), out
            )
        assert not Warehouse(spark, out).holds("invoices")

    @pytest.mark.parametrize("change", ["drop", "repeat", "add"])
    def test_invalid_header_raises_even_without_records(self, spark, tmp_path, change):
        schema_columns = list(CLASSIFIED_INVOICE_COLUMNS)
        headers = {
            "drop": schema_columns[1:],
            "repeat": schema_columns + ["amount"],
            "add": schema_columns + ["x"],
        }
        with pytest.raises(JobError, match="CSV headings"):
            plans.bootstrap_invoices(spark, self.write(tmp_path, [], headers[change]))

    def test_incremental_import_builds_logins_and_upload_rules_once(
        self, spark, tables, tmp_path, out, monkeypatch
    ):
        ada = {
            "team_member": "Ada",
            "logins": [("SYS-B", "ADA"), ("SYS-B", None), None],
        }
        roster = [
            ada,
            ada,
            ada | {"team_member": "Bo"},
            {"team_member": "Cy", "logins": None},
        ]
        companies = [
            {
                "company_code": "K2",
                "upload_rules": [("77", None), ("77", None), (None, "X"), None],
            },
            {"company_code": "1000", "upload_rules": []},
        ]
        common_fields = {"entry_date": MON, "company_code": "K2", "document_type": "??"}
        erp_rows = [
            export_row(supplier_number=number, **common_fields)
            for number in (77, 77, None)
        ]
        erp_rows += [
            export_row(user_id=user, **common_fields) for user in ("GUEST", None)
        ] * 10
        data = tables(team_members=roster, companies=companies, erp_rows=erp_rows)
        history_path = self.write(
            tmp_path,
            fill_defaults("invoices", [{"extraction_date": NEXT_EXTRACTION_DATE}]),
        )
        roster_rows_read = count_scanned_rows(monkeypatch, spark, "team_members")
        company_rows_read = count_scanned_rows(monkeypatch, spark, "companies")

        ledger = plans.take_over_history(spark, data, history_path, out)
        assert lookup(ledger, "extraction_date", "stored_rows") == {
            EXTRACTION_DATE: 2,
            NEXT_EXTRACTION_DATE: 1,
        }
        warehouse = Warehouse(spark, out)
        imported = warehouse.read("invoices", [EXTRACTION_DATE])
        assert rows(imported, "team_member", "is_csv") == [("Ada", 0), ("Ada", 1)]
        assert lookup(warehouse.read("unknown_users"), "user_id", "row_count") == {
            "GUEST": 10
        }
        assert rows(warehouse.read("unknown_doc_types")) == [(EXTRACTION_DATE, "??", 3)]
        assert roster_rows_read.value == len(roster)
        # Three scans: one for the upload rules, one to size the country lookup and one to join it.
        assert company_rows_read.value == 3 * len(companies)

    def test_incremental_import_adds_no_rows_with_empty_roster(
        self, spark, tables, tmp_path
    ):
        data = tables(
            team_members=[], companies=[], erp_rows=[export_row(entry_date=MON)]
        )
        history_path = self.write(
            tmp_path,
            fill_defaults("invoices", [{}, {"extraction_date": NEXT_EXTRACTION_DATE}]),
        )
        ledger = plans.take_over_history(spark, data, history_path)
        assert lookup(ledger, "extraction_date", "stored_rows") == {
            NEXT_EXTRACTION_DATE: 1
        }

    def test_mixed_layout_history_is_parsed_once_before_incremental_import(
        self, spark, tables, tmp_path, monkeypatch
    ):
        history = fill_defaults(
            "invoices",
            [{}, {"extraction_date": NEXT_EXTRACTION_DATE, "entry_date": WED}],
        )
        schema_columns = list(CLASSIFIED_INVOICE_COLUMNS)
        for offset, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_STRINGS] * 6):
            (folder := tmp_path / "history" / str(offset)).mkdir(parents=True)
            self.write(
                folder,
                history,
                schema_columns[offset:] + schema_columns[:offset],
                quoting=quoting,
            )
        rows_parsed = spark.sparkContext.accumulator(0)
        reorder_columns = csv_files._in_declared_order

        def count_and_reorder(batches):
            return reorder_columns(
                rows_parsed.add(len(batch)) or batch for batch in batches
            )

        monkeypatch.setattr(csv_files, "_in_declared_order", count_and_reorder)
        data = tables(erp_rows=[export_row(entry_date=THU, amount="2.50")])
        small_batch_conf = {
            "files.openCostInBytes": "0",
            "execution.arrow.maxRecordsPerBatch": "2",
        }
        with settings(spark, small_batch_conf):
            ledger = plans.take_over_history(spark, data, f"{tmp_path}/history/*")
        assert rows_parsed.value == 12 * 3
        assert rows(ledger) == [
            (EXTRACTION_DATE, THU, THU, 1, 1, THU, THU, 2.5, False),
            (NEXT_EXTRACTION_DATE, FRI, THU, 12, 12, WED, WED, -12, True),
        ]
