"""Validation of front-desk events.

An event is valid when its kind, trimmed and lower-cased, is one of:

- ``charge`` or ``payment`` with folio_id and amount set;
- ``room_status`` with room_id set and a status among the room statuses;
- ``state`` with folio_id set and a status among the folio states.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Housekeeping statuses of a room.
ROOM_STATUSES = ("available", "occupied", "dirty")
# Folio states, in workflow order.
FOLIO_STATES = ("draft", "sent", "sale", "done", "cancel")
EVENT_KINDS = ("charge", "payment", "room_status", "state")


def normalized_kind(kind: Column) -> Column:
    return F.lower(F.trim(kind))


def invalid_reason(kind: Column, folio_id: Column, room_id: Column,
                   amount: Column, status: Column) -> Column:
    """NULL for a valid event, else why it is quarantined."""
    k = normalized_kind(kind)
    money_kind = k.isin("charge", "payment")
    return (
        F.when(kind.isNull() | ~k.isin(*EVENT_KINDS), F.lit("unknown kind"))
        .when(money_kind & folio_id.isNull(), F.lit("no folio"))
        .when(money_kind & amount.isNull(), F.lit("no amount"))
        .when((k == "room_status") & room_id.isNull(), F.lit("no room"))
        .when((k == "room_status") & ~F.coalesce(status.isin(*ROOM_STATUSES), F.lit(False)),
              F.lit("bad room status"))
        .when((k == "state") & folio_id.isNull(), F.lit("no folio"))
        .when((k == "state") & ~F.coalesce(status.isin(*FOLIO_STATES), F.lit(False)),
              F.lit("bad folio state"))
    )


def is_valid(kind: Column, folio_id: Column, room_id: Column,
             amount: Column, status: Column) -> Column:
    return invalid_reason(kind, folio_id, room_id, amount, status).isNull()
