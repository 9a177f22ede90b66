"""Guest master-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import guests as ops
from stayledger.session import new_run_dir
from stayledger.sources.snapshots import read_snapshot, write_snapshot
from stayledger.sources.tables import Tables


def guest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partner with the person it belongs to and that person's record count."""
    return ops.guest_dedup(Tables(spark, data_dir).partner)


GUEST_DEDUP_SQL = """
WITH p AS (
  SELECT partner_id,
         lower(regexp_replace(trim(nfc_normalize(name)), ' +', ' ', 'g')) AS k_name,
         nullif(upper(regexp_replace(vat, '[^0-9A-Za-z]', '', 'g')), '') AS k_vat,
         nullif(lower(trim(nfc_normalize(email))), '') AS k_email
  FROM partner),
k AS (SELECT * FROM p WHERE k_name IS NOT NULL AND k_vat IS NOT NULL AND k_email IS NOT NULL)
SELECT partner_id, min(partner_id) OVER w AS person_id, count(*) OVER w AS records
FROM k WINDOW w AS (PARTITION BY k_name, k_vat, k_email)
UNION ALL
SELECT partner_id, partner_id, 1 FROM p
WHERE partner_id NOT IN (SELECT partner_id FROM k)
"""


def guest_merge_run(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge the partner records of each person into one and repoint all references to it.

    Writes ``partner``, ``folio``, ``payment``, ``invoice`` and ``vehicle``
    snapshots. Returns the absorbed records, each with its survivor and how many
    rows named it before the run. Run on its own snapshots, it absorbs nothing.
    """
    t = Tables(spark, data_dir)
    run = run_dir or new_run_dir(spark, "guest_merge_run")
    write_snapshot(ops.absorbed_partners(t.partner), run, "absorbed")
    absorbed = read_snapshot(spark, run, "absorbed")
    write_snapshot(ops.partner_references(absorbed, t.folio, t.payment, t.invoice, t.vehicle),
                   run, "result")
    write_snapshot(ops.merge_partners(t.partner, absorbed), run, "partner")
    folio = ops.repoint_companions(ops.repoint(t.folio, "partner_id", absorbed), absorbed)
    write_snapshot(folio, run, "folio")
    write_snapshot(ops.repoint(t.payment, "partner_id", absorbed), run, "payment")
    write_snapshot(ops.repoint(t.invoice, "partner_id", absorbed), run, "invoice")
    write_snapshot(ops.repoint(t.vehicle, "driver_id", absorbed), run, "vehicle")
    return read_snapshot(spark, run, "result")


GUEST_MERGE_RUN_SQL = r"""
WITH k AS (
  SELECT partner_id,
         nullif(lower(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g')), '') AS n,
         nullif(lower(regexp_replace(nfc_normalize(vat), '[^\p{L}\p{Nd}]', '', 'g')), '') AS v,
         nullif(lower(regexp_replace(nfc_normalize(email), '^\s+|\s+$', '', 'g')), '') AS e
  FROM partner),
m AS (SELECT partner_id, min(partner_id) OVER (PARTITION BY n, v, e) AS survivor_id
      FROM k WHERE n IS NOT NULL AND v IS NOT NULL AND e IS NOT NULL),
f AS (SELECT partner_id, count(*) AS c FROM folio GROUP BY 1),
g AS (SELECT partner_id, count(*) AS c
      FROM (SELECT unnest(list_distinct(companion_ids)) AS partner_id FROM folio) GROUP BY 1),
p AS (SELECT partner_id, count(*) AS c FROM payment GROUP BY 1),
i AS (SELECT partner_id, count(*) AS c FROM invoice GROUP BY 1),
v AS (SELECT driver_id AS partner_id, count(*) AS c FROM vehicle GROUP BY 1)
SELECT partner_id, survivor_id, coalesce(f.c, 0) AS folios, coalesce(g.c, 0) AS companions,
       coalesce(p.c, 0) AS payments, coalesce(i.c, 0) AS invoices, coalesce(v.c, 0) AS vehicles
FROM m LEFT JOIN f USING (partner_id) LEFT JOIN g USING (partner_id)
LEFT JOIN p USING (partner_id) LEFT JOIN i USING (partner_id) LEFT JOIN v USING (partner_id)
WHERE partner_id <> survivor_id
"""
