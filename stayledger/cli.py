"""Run a job from the command line and write its result as Parquet.

    python -m stayledger list
    python -m stayledger owing_folios /data/hotel /out/owing [--master local[8]]

Jobs read the tables of ``data_dir`` (one ``<table>.parquet`` per table) and
write their result to ``out_dir``, which must not exist yet. Jobs that change
state also write their snapshots under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that needs nothing but the tables of a data folder."""
    from stayledger.plans import (
        analytics,
        availability,
        billing,
        guests,
        lifecycle,
        models,
        reports,
        rooms,
        runs,
        stays,
    )
    from stayledger.streaming import jobs as streams

    return {
        "adult_count": lifecycle.adult_count,
        "advance_room_status": rooms.advance_room_status,
        "approx_distinct_guests": analytics.approx_distinct_guests,
        "approx_stay_quantiles": analytics.approx_stay_quantiles,
        "availability_calendar": availability.availability_calendar,
        "available_rooms": availability.available_rooms,
        "booking_blocks": availability.booking_blocks,
        "cancellation_risk_model": models.cancellation_risk_model,
        "catalog_by_category": rooms.catalog_by_category,
        "checkout_run": runs.checkout_run,
        "companion_roster": reports.companion_roster,
        "company_currency_amount": billing.company_currency_amount,
        "daily_arrivals_departures": reports.daily_arrivals_departures,
        "data_integrity_report": reports.data_integrity_report,
        "default_checkin": stays.default_checkin,
        "default_checkout": stays.default_checkout,
        "default_line_dates": stays.default_line_dates,
        "delete_blockers": lifecycle.delete_blockers,
        "desk_event_ingest": streams.desk_event_ingest,
        "double_booked_pairs": availability.double_booked_pairs,
        "draft_payments": lifecycle.draft_payments,
        "event_lateness_profile": analytics.event_lateness_profile,
        "extend_stay_run": runs.extend_stay_run,
        "extension_conflicts": availability.extension_conflicts,
        "extra_day_folios": stays.extra_day_folios,
        "first_room_line": reports.first_room_line,
        "folio_action_flags": lifecycle.folio_action_flags,
        "folio_balance": billing.folio_balance,
        "folio_duration": stays.folio_duration,
        "folio_edit_locks": lifecycle.folio_edit_locks,
        "folio_payments": billing.folio_payments,
        "folio_total_report": reports.folio_total_report,
        "format_money": reports.format_money,
        "guest_dedup": guests.guest_dedup,
        "guest_merge_run": guests.guest_merge_run,
        "folio_invoice_run": runs.folio_invoice_run,
        "guest_stay_history": billing.guest_stay_history,
        "invoice_driver_run": runs.invoice_driver_run,
        "link_payments_to_invoices": billing.link_payments_to_invoices,
        "localize_labels": reports.localize_labels,
        "mark_rooms_dirty": rooms.mark_rooms_dirty,
        "night_audit": billing.night_audit,
        "non_draft_payments": billing.non_draft_payments,
        "occupancy_by_night": availability.occupancy_by_night,
        "overstay_threshold": stays.overstay_threshold,
        "owing_folios": billing.owing_folios,
        "payment_ledger": billing.payment_ledger,
        "payment_receipt_run": runs.payment_receipt_run,
        "payment_reconciliation": billing.payment_reconciliation,
        "receivables_rollup": billing.receivables_rollup,
        "refresh_folio_totals": billing.refresh_folio_totals,
        "rebook_double_bookings": availability.rebook_double_bookings,
        "registration_card_run": runs.registration_card_run,
        "reopen_violations": lifecycle.reopen_violations,
        "restaurant_order_run": runs.restaurant_order_run,
        "room_line_nights": stays.room_line_nights,
        "room_status_board": rooms.room_status_board,
        "room_turnaround": rooms.room_turnaround,
        "settlement_due": lifecycle.settlement_due,
        "stale_duration_audit": stays.stale_duration_audit,
        "stale_totals_audit": billing.stale_totals_audit,
        "stream_dirty_rooms_by_hotel": streams.stream_dirty_rooms_by_hotel,
        "stream_folio_balance": streams.stream_folio_balance,
        "stream_folio_state": streams.stream_folio_state,
        "stream_hourly_charges": streams.stream_hourly_charges,
        "stream_reopen_alerts": streams.stream_reopen_alerts,
        "stream_room_status": streams.stream_room_status,
        "top_folios_by_charges": analytics.top_folios_by_charges,
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stayledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(available))
        return 0
    if args.job not in available or not args.data_dir or not args.out_dir:
        parser.error(f"give a job ({', '.join(available)}), a data folder and an output folder")
    from stayledger.session import build_session

    spark = build_session(args.master, app=f"stayledger-{args.job}")
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
