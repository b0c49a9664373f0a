"""Each data-quality rule passes on clean input and catches a one-row fault."""

from decimal import Decimal as Dm

import pytest

from tests.fixtures import T, clean_rows, make_sources
from tillstar.config import DEFAULT
from tillstar.operators import quality


def found(spark, rule=None, **changes):
    """Offending (rule, key) pairs; only the group holding `rule` when given."""
    src = make_sources(spark, **changes)
    groups = [g for g in quality.ALL_GROUPS if rule is None or rule in g.names]
    return {(r.rule, r.offending_key) for r in
            quality.evaluate(src, DEFAULT, groups).collect()}


def replace_row(table, index, **fields):
    rows = clean_rows()[table]
    names = [f.name for f in quality.SOURCE_SCHEMAS[table].fields]
    row = list(rows[index])
    for k, v in fields.items():
        row[names.index(k)] = v
    return {table: rows[:index] + [tuple(row)] + rows[index + 1:]}


def test_clean_sources_pass_every_rule(spark):
    assert found(spark) == set()


MUTATIONS = [
    ("pk_sales_order", "1", lambda: {"sales_order": clean_rows()["sales_order"] + clean_rows()["sales_order"][:1]}),
    ("fk_sales_order_customer_id", "99", lambda: replace_row("sales_order", 0, customer_id=99)),
    ("fk_sales_order_channel_id", "3", lambda: replace_row("sales_order", 1, channel_id=3)),
    ("domain_sales_order_status", "paid ", lambda: replace_row("sales_order", 2, status="paid ")),
    ("score_range", "5", lambda: replace_row("nps_response", 4, score=11)),
    ("positive_quantity", "41", lambda: replace_row("sales_order_item", 3, quantity=0)),
    ("unique_customer_account_email", "ana@example.com",
     lambda: replace_row("customer_account", 1, email="ana@example.com")),
    ("ascii_email", "ñandu@example.com", lambda: replace_row("customer_account", 2, email="ñandu@example.com")),
    ("line_total", "11", lambda: replace_row("sales_order_item", 0, line_total=Dm("12000.02"))),
    ("list_price", "21", lambda: replace_row("sales_order_item", 1, unit_price=Dm("14999.99"))),
    ("tax", "2", lambda: replace_row("sales_order", 1, tax_amount=Dm("6300.02"))),
    ("order_total", "3", lambda: replace_row("sales_order", 2, total_amount=Dm("54450.02"))),
    ("shipping_fee", "1", lambda: replace_row("sales_order", 0, shipping_fee=Dm("1500.00"))),
    ("store_matches_channel", "2", lambda: replace_row("sales_order", 1, store_id=None)),
    ("store_payment_delay", "2", lambda: replace_row("payment", 1, paid_at=T(2024, 1, 20, 15, 5, 1))),
    ("method_by_channel", "1", lambda: replace_row("payment", 0, method="CASH", transaction_ref=None)),
    ("payment_amount", "3", lambda: replace_row("payment", 2, amount=Dm("54450.01"))),
    ("shipment_timeline", "3", lambda: replace_row("shipment", 1, tracking_number="")),
    ("state_combinations", "3", lambda: replace_row("shipment", 1, status="CANCELLED",
                                                    shipped_at=None, tracking_number=None)),
    ("paid_online_ships", "1", lambda: {"shipment": clean_rows()["shipment"][1:]}),
    ("order_in_session", "3", lambda: replace_row("web_session", 1, ended_at=T(2024, 2, 2, 11, 59, 59))),
    ("nps_after_purchase", "1", lambda: replace_row("nps_response", 0, responded_at=T(2024, 1, 14, 23, 0, 0))),
    ("inactive_no_orders", "12", lambda: {"sales_order": clean_rows()["sales_order"] + [
        (5, 12, 2, 1, T(2025, 8, 1, 12, 0, 0), None, 1, "CREATED", "ARS", Dm("0.00"), Dm("0.00"),
         Dm("0.00"), Dm("0.00"))]}),
    ("store_hours", "2", lambda: replace_row("sales_order", 1, order_date=T(2024, 1, 21, 15, 0, 0))),
    ("carry_out", "2", lambda: replace_row("sales_order", 1, shipping_fee=Dm("1500.00"))),
    ("carry_out", "2", lambda: replace_row("shipment", 1, order_id=2)),
    ("online_not_to_store", "1", lambda: replace_row("sales_order", 0, shipping_address_id=2)),
    ("max_one_shipment", "1", lambda: replace_row("shipment", 1, order_id=1)),
    ("payment_fields", "1", lambda: replace_row("payment", 0, transaction_ref=None)),
    ("payment_fields", "4", lambda: replace_row("payment", 3, paid_at=T(2024, 2, 10, 16, 1, 0), transaction_ref="TX4")),
    ("paid_after_order", "1", lambda: replace_row("payment", 0, paid_at=T(2024, 1, 5, 10, 59, 59))),
    ("after_snapshot_web_session_started_at", "103",
     lambda: replace_row("web_session", 3, started_at=T(2025, 10, 1, 0, 0, 0), ended_at=None)),
]


@pytest.mark.parametrize("rule,key,change", MUTATIONS, ids=[m[0] for m in MUTATIONS])
def test_rule_catches_its_fault(spark, rule, key, change):
    hits = found(spark, rule, **change())
    assert (rule, key) in hits


def test_exact_tolerance_passes(spark):
    # A difference of exactly 0.01 is within tolerance.
    assert ("line_total", "11") not in found(
        spark, "line_total", **replace_row("sales_order_item", 0, line_total=Dm("12000.01")))


def test_order_on_exact_session_bounds_is_inside(spark):
    hits = found(spark, "order_in_session",
                 **replace_row("web_session", 0, started_at=T(2024, 1, 5, 11, 0, 0),
                               ended_at=T(2024, 1, 5, 11, 0, 0)))
    assert ("order_in_session", "1") not in hits


def test_report_lists_every_rule_with_samples(spark):
    src = make_sources(spark, **replace_row("sales_order_item", 3, quantity=0))
    report = {r.rule: r for r in quality.validation_report(src, DEFAULT).collect()}
    assert set(report) == set(quality.ALL_RULE_NAMES)
    assert len(report) == 82
    assert not report["positive_quantity"].passed
    assert report["positive_quantity"].violations == 1
    assert report["positive_quantity"].sample == "41"
    assert report["pk_province"].passed and report["pk_province"].sample == ""


def test_sample_is_the_five_smallest_in_numeric_order(spark):
    items = clean_rows()["sales_order_item"]
    extra = [(k, 1, 100, 0, Dm("6000.00"), Dm("0.00"), Dm("0.00")) for k in (9, 100, 20, 3, 1000, 7)]
    src = make_sources(spark, sales_order_item=items + extra)
    report = {r.rule: r for r in quality.validation_report(src, DEFAULT).collect()}
    assert report["positive_quantity"].sample == "3, 7, 9, 20, 100"
    assert report["positive_quantity"].violations == 6


def test_validation_run_writes_the_report_then_fails(spark, tmp_path):
    from tillstar.plans.validation import run_source_validation

    source_dir = tmp_path / "sources"
    rows = clean_rows()
    rows.update(replace_row("sales_order_item", 3, quantity=0))
    src = make_sources(spark, rows=rows)
    for table, df in src.items():
        df.write.parquet(str(source_dir / f"{table}.parquet"))
    report_path = str(tmp_path / "report")
    with pytest.raises(quality.DataQualityError, match="positive_quantity"):
        run_source_validation(spark, str(source_dir), report_path)
    written = {r.rule: r.violations for r in spark.read.parquet(report_path).collect()}
    assert written["positive_quantity"] == 1 and len(written) == 82
