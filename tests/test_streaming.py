"""Tests for late data, redelivery and crash recovery. The SQL parity tests replay full tables."""

from datetime import date, timedelta
from decimal import Decimal as D
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, utc_timestamp, make_source_df
from tillhouse.streaming.carts import CartSessions
from tillhouse.streaming.orders import LatestOrderStatus, OrderLineValidation
from tillhouse.streaming.payments import CapturedRevenue, OrderPaymentMatch
from tillhouse.streaming.stock import MovementIngest, StockLevels

NOON = utc_timestamp("2026-03-01 12:00")


def later(**duration):
    return NOON + timedelta(**duration)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands records, runs a job and deletes its last checkpoint commit.

    This simulates a crash, so the next run replays a batch whose output is already written.
    """

    def land_and_run(job, **records):
        for source, rows in records.items():
            df = make_source_df(spark, source, *rows).coalesce(1)
            df.write.mode("append").parquet(f"{tmp_path}/landing/{source}")
        job.run(f"{tmp_path}/landing")
        commits_dir = tmp_path / "job/checkpoint/commits"
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return job.read()

    return land_and_run


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/job"


def test_movements_are_ingested_once_and_partitioned_by_utc_date(
    spark, deliver, target
):
    job = MovementIngest(spark, target)
    deliver(
        job, inventory_movements=[{"movement_id": 1, "created_at": later(hours=13)}]
    )
    deliver(job, inventory_movements=[{"movement_id": 2}])
    assert_rows_equal(
        deliver(job).select("movement_id", "dt"), [(1, "2026-03-02"), (2, "unknown")]
    )


def test_stock_levels_do_not_double_count_on_replay(spark, deliver, target):
    def make_movement(variant_id, delta, ts):
        return {"variant_id": variant_id, "quantity_delta": delta, "created_at": ts}

    reserved = make_source_df(
        spark, "inventory", {"variant_id": 1, "quantity_reserved": 2}
    )
    job = StockLevels(spark, target, reserved)
    deliver(
        job, inventory_movements=[make_movement(1, 5, NOON), make_movement(2, 1, None)]
    )
    levels = deliver(job, inventory_movements=[make_movement(1, -3, later(days=-400))])
    assert_rows_equal(levels, [(1, 2, 2, NOON, 0, True), (2, 1, 1, None, 1, False)])


def test_daily_revenue_deduplicates_redeliveries_and_includes_late_payments(
    spark, deliver, target
):
    def make_payment(payment_id, ts, status="captured"):
        return {
            "payment_id": payment_id,
            "amount": D(10),
            "status": status,
            "created_at": ts,
        }

    job = CapturedRevenue(spark, target)
    deliver(job, payments=[make_payment(1, NOON), make_payment(1, NOON)])
    deliver(job, payments=[make_payment(2, later(days=365)), make_payment(1, NOON)])
    totals = deliver(
        job, payments=[make_payment(1, NOON), make_payment(3, NOON, "refunded")]
    )
    assert_rows_equal(
        totals,
        [(date(2026, 3, 1), None, 10, 10, 1, 1), (date(2027, 3, 1), None, 10, 0, 1, 0)],
    )


def test_out_of_order_status_change_only_updates_first_timestamp(
    spark, deliver, target
):
    def make_change(history_id, status, ts):
        return {
            "history_id": history_id,
            "order_id": 1,
            "status": status,
            "changed_at": ts,
        }

    job = LatestOrderStatus(spark, target)
    deliver(
        job,
        order_status_history=[
            make_change(2, "shipped", NOON),
            make_change(1, "paid", NOON),
        ],
    )
    late_changes = [
        make_change(3, "pending", later(days=-30)),
        make_change(4, "lost", None),
    ]
    assert_rows_equal(
        deliver(job, order_status_history=late_changes),
        [(1, 2, "shipped", NOON, later(days=-30))],
    )


def test_orders_and_payments_match_regardless_of_arrival_order(spark, deliver, target):
    def make_capture(payment_id, order_id, ts):
        return {
            "payment_id": payment_id,
            "order_id": order_id,
            "status": "captured",
            "created_at": ts,
        }

    def select_ids(matches):
        return matches.select("order_id", "payment_id")

    job = OrderPaymentMatch(spark, target)
    early_payment = make_capture(20, 2, later(hours=72))
    orders = [{"order_id": order_id, "ordered_at": NOON} for order_id in (1, 2, 3)]
    assert_rows_equal(
        select_ids(deliver(job, orders=orders[:1], payments=[early_payment])),
        [(1, None)],
    )
    payments = [
        make_capture(10, 1, NOON),
        early_payment,
        make_capture(30, 3, later(hours=72, microseconds=1)),
    ]
    matches = deliver(job, orders=orders[1:], payments=payments)
    assert_rows_equal(select_ids(matches), [(1, 10), (2, 20), (3, None)])


def test_line_is_written_once_when_its_order_arrives_before_crash_recovery(
    spark, deliver, target
):
    def make_job(*order_ids):
        orders = make_source_df(
            spark, "orders", *({"order_id": order_id} for order_id in order_ids)
        )
        variants = make_source_df(spark, "product_variants", {"variant_id": 1})
        return OrderLineValidation(spark, target, orders, variants)

    def make_line(order_id, qty):
        return {"order_id": order_id, "variant_id": 1, "qty": qty}

    failing_job = make_job(1)
    failing_job.accepted.write = Mock(
        side_effect=OSError("stopped between the two writes")
    )
    with pytest.raises(StreamingQueryException, match="between the two writes"):
        deliver(failing_job, order_items=[make_line(1, None), make_line(2, 1)])

    deliver(make_job(1, 2), order_items=[make_line(2, 0), make_line(2, 5)])
    assert_rows_equal(
        make_job().accepted.read().select("order_id", "qty"), [(1, None), (2, 5)]
    )
    quarantined = make_job().quarantine.read().select("order_id", "qty", "outcome")
    assert_rows_equal(quarantined, [(2, 1, "unknown_order"), (2, 0, "out_of_range")])


def test_late_cart_item_merges_two_sessions(spark, deliver, target):
    def make_cart_item(ts):
        return {"cart_id": 1, "qty": 2, "created_at": ts}

    job = CartSessions(spark, target)
    after_gap = later(minutes=90, microseconds=1)
    first_batch = [
        make_cart_item(NOON),
        make_cart_item(later(minutes=60)),
        make_cart_item(after_gap),
    ]
    assert deliver(job, cart_items=first_batch).count() == 3
    assert_rows_equal(
        deliver(job, cart_items=[make_cart_item(later(minutes=30))]),
        [(1, NOON, later(minutes=60), 3, 6), (1, after_gap, after_gap, 1, 2)],
    )


def test_resuming_existing_table_without_checkpoint_raises(spark, deliver, target):
    job = CartSessions(spark, target)
    job.sessions.write(0, job.read())
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        deliver(job)
