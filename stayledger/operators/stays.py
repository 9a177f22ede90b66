"""Stay rules: the extra-hours threshold, billable days and line quantities.

The threshold of a folio comes from the company of the folio's hotel. The
company table holds a handful of legal entities and never grows with the
data, so it is the one dimension broadcast by hint; the hotel table grows with
the chain and is left to Spark's size-checked join selection (static file-size
estimate, then the runtime size under adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.stay import billable_days, extra_day_charged
from stayledger.functions.timezones import (
    LOOSE_FORMAT,
    SERVER_FORMAT,
    default_checkin_at,
    default_checkout_at,
    local_text_to_utc_text,
)


def distinct_lines(folio_line: DataFrame) -> DataFrame:
    """One row per line_id: the export repeats some rows verbatim."""
    return folio_line.dropDuplicates(["line_id"])


def company_hours(company: DataFrame) -> DataFrame:
    return F.broadcast(company.select(
        "company_id", F.coalesce("additional_hours", F.lit(0)).alias("additional_hours")))


def with_threshold(folio: DataFrame, hotel: DataFrame, company: DataFrame) -> DataFrame:
    """Add ``company_id`` (of the folio's hotel) and ``additional_hours`` (0 when unknown)."""
    h = hotel.select("hotel_id", "company_id")
    return (
        folio.join(h, "hotel_id", "left")
        .join(company_hours(company), "company_id", "left")
        .withColumn("additional_hours", F.coalesce("additional_hours", F.lit(0)))
    )


def overstay_threshold(folio: DataFrame, hotel: DataFrame, company: DataFrame) -> DataFrame:
    """The extra-hours threshold of every folio, through its hotel and company."""
    return with_threshold(folio.select("folio_id", "hotel_id"), hotel, company).select(
        "folio_id", "hotel_id", "company_id",
        F.col("additional_hours").cast("int").alias("additional_hours"))


def folio_duration(folio: DataFrame, hotel: DataFrame, company: DataFrame) -> DataFrame:
    """Billable days of every folio's stay; the stored duration is ignored."""
    f = with_threshold(
        folio.select("folio_id", "hotel_id", "checkin_date", "checkout_date"), hotel, company)
    return f.select(
        "folio_id",
        F.col("additional_hours").cast("int").alias("additional_hours"),
        billable_days(F.col("checkin_date"), F.col("checkout_date"),
                      F.col("additional_hours")).alias("duration"),
    )


def stale_duration_audit(folio: DataFrame, hotel: DataFrame, company: DataFrame) -> DataFrame:
    """Folios whose stored duration disagrees with the rule (NULL counts as different)."""
    f = with_threshold(
        folio.select("folio_id", "hotel_id", "checkin_date", "checkout_date", "duration"),
        hotel, company)
    computed = billable_days(F.col("checkin_date"), F.col("checkout_date"),
                             F.col("additional_hours"))
    return (
        f.select("folio_id", "hotel_id", F.col("duration").alias("stored_duration"),
                 computed.alias("computed_duration"))
        .where(~F.col("stored_duration").eqNullSafe(F.col("computed_duration")))
        .withColumn("difference",
                    (F.col("computed_duration") - F.col("stored_duration")).cast("int"))
    )


def extra_day_folios(folio: DataFrame, hotel: DataFrame, company: DataFrame) -> DataFrame:
    """Per company: how many stays were charged one more day for leftover hours."""
    f = (
        folio.select("hotel_id", "checkin_date", "checkout_date")
        .join(hotel.select("hotel_id", "company_id"), "hotel_id")
        .join(company_hours(company), "company_id")
    )
    extra = extra_day_charged(F.col("checkin_date"), F.col("checkout_date"),
                              F.col("additional_hours"))
    return (
        f.groupBy("company_id")
        .agg(F.max("additional_hours").cast("int").alias("additional_hours"),
             F.count(F.lit(1)).alias("folios"),
             F.count_if(extra).alias("extra_day_folios"))
        .withColumn("extra_day_share",
                    (F.col("extra_day_folios") / F.col("folios")).cast("double"))
    )


def line_thresholds(folio: DataFrame, hotel: DataFrame, company: DataFrame) -> DataFrame:
    """``folio_id -> additional_hours`` for joining onto lines."""
    return with_threshold(folio.select("folio_id", "hotel_id"), hotel, company).select(
        "folio_id", "additional_hours")


def room_line_nights(folio_line: DataFrame, folio: DataFrame, hotel: DataFrame,
                     company: DataFrame, now: Column) -> DataFrame:
    """Quantity of every line from its own dates; a missing date is taken as ``now``."""
    lines = distinct_lines(folio_line.select("line_id", "folio_id", "checkin_date",
                                             "checkout_date"))
    th = line_thresholds(folio, hotel, company)
    j = lines.join(th, "folio_id", "left")
    cin = F.coalesce(F.col("checkin_date"), now)
    cout = F.coalesce(F.col("checkout_date"), now)
    return j.select(
        "line_id", "folio_id", cin.alias("checkin_date"), cout.alias("checkout_date"),
        billable_days(cin, cout, F.coalesce(F.col("additional_hours"), F.lit(0))).alias("qty"),
    )


def default_line_dates(folio_line: DataFrame, folio: DataFrame, now: Column) -> DataFrame:
    """Fill each line's dates from the line, else its folio, else ``now``, with the source."""
    lines = distinct_lines(folio_line.select("line_id", "folio_id", "checkin_date",
                                             "checkout_date"))
    f = folio.select("folio_id", F.col("checkin_date").alias("f_in"),
                     F.col("checkout_date").alias("f_out"))
    j = lines.join(f, "folio_id", "left")

    def pick(own: str, inherited: str):
        value = F.coalesce(F.col(own), F.col(inherited), now)
        source = (F.when(F.col(own).isNotNull(), "line")
                  .when(F.col(inherited).isNotNull(), "folio").otherwise("now"))
        return value, source

    cin, in_src = pick("checkin_date", "f_in")
    cout, out_src = pick("checkout_date", "f_out")
    return j.select("line_id", "folio_id", cin.alias("checkin_date"),
                    cout.alias("checkout_date"), in_src.alias("in_source"),
                    out_src.alias("out_source"))


def default_checkin(hotel: DataFrame, now: Column) -> DataFrame:
    """Check-in time each hotel would propose at ``now``."""
    return hotel.select("hotel_id", "tz",
                        default_checkin_at(now, F.col("tz")).alias("default_checkin"))


def default_checkout(hotel: DataFrame, now: Column) -> DataFrame:
    """Checkout time each hotel would propose at ``now``."""
    return hotel.select("hotel_id", "tz",
                        default_checkout_at(now, F.col("tz")).alias("default_checkout"))


def local_to_utc(rows: DataFrame, src: str = "src", tz: str = "tz",
                 keep_unparsable: bool = True, src_fmt: str | None = LOOSE_FORMAT,
                 dst_fmt: str | None = SERVER_FORMAT) -> DataFrame:
    """Add ``utc_text``: local wall-clock text of zone ``tz`` written in UTC.

    No shift for a NULL or unknown zone; unparsable text is kept as it is
    (or NULL when ``keep_unparsable`` is false); a missing format keeps every
    text as it is.
    """
    return rows.withColumn("utc_text", local_text_to_utc_text(
        F.col(src), F.col(tz), keep_unparsable, src_fmt, dst_fmt))
