"""Process a single JSON request using the same rules as the requests table."""

import json
import time
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans import dispatch, requests
from feedloom.plans.export import FeedRun, write_export
from feedloom.plans.filters import select_products
from feedloom.plans.settings import Scope
from feedloom.plans.strictness import STRICT_OUTCOMES
from feedloom.sinks.store import Store
from feedloom.sources.tables import SCHEMAS, Tables, read_table, open_tables

_FILTER_LISTS = ("product_filters", "meta_filters")


class InvalidRequest(ValueError):
    """Raised when a request is rejected. Neither ``code`` nor the message includes option values."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


class Request:
    """A request of the form ``{"connection_info": {...}, "file_info": {...}}``.

    The ``product_filters`` and ``meta_filters`` options are lists of ``{"filter": ..., "value": ...}``, optionally
    encoded as JSON strings. The request id is its arrival time in microseconds. Passing ``strict`` enables the
    ``strict_export`` flag, overriding any value in the JSON.
    """

    def __init__(self, spark: SparkSession, text: str, *, strict: bool = False):
        try:
            self._row = _as_table_row(json.loads(text))
        except (ValueError, TypeError, AttributeError):
            raise InvalidRequest(
                "invalid_json", "the request is not a JSON object of the expected form"
            ) from None
        if strict:
            self._row["connection_info"].append(
                {"name": requests.STRICT_FLAG, "value": "true"}
            )
        self._spark = spark
        self._id = time.time_ns() // 1000

    def admit(self, data_dir: str, store: Store, *, all_shops: bool = False) -> Tables:
        """Log and validate the request, then return the tables for its shop, or for every shop if ``all_shops``.

        Raises :class:`InvalidRequest` if the request is rejected.
        """
        request_df = self._for_shops(self._spark.range(1).toDF("shop_id"))
        dispatch.log_requests(request_df, f"{store.folder}/{dispatch.ACCESS_LOG}")
        outcomes = dispatch.with_outcomes(
            request_df, read_table(self._spark, data_dir, "shops")
        )
        if error := (
            requests.get_validation_errors(outcomes)
            if all_shops
            else dispatch.get_rejections(outcomes)
        ).first():
            raise InvalidRequest(error.error_code, error.message)
        return open_tables(
            self._spark,
            data_dir,
            None if all_shops else outcomes.select("shop_id").first().shop_id,
        )

    @property
    def wants_summary(self) -> bool:
        return self._row["request_type"] == "list"

    def export(
        self, tables: Tables, store: Store, *, apply_filters: bool = False
    ) -> FeedRun:
        """Publish the requested feed for every shop in ``tables``, even if the feed is empty.

        The platform normally applies the product filters when it builds an export. Set ``apply_filters`` to apply
        them here if the exports are unfiltered.
        """
        request_df = self._for_shops(tables("shops"))
        selected_products = None
        if apply_filters:
            selected_products = select_products(
                tables, requests.with_filters(request_df).select("shop_id", "filters")
            )
        scope = Scope.per_shop(
            requests.with_settings(request_df).select(
                "shop_id", "request_id", "settings"
            )
        )
        with store.publish("feeds") as release:
            return write_export(release, tables, scope, selected_products)

    def aborts(self, store: Store) -> DataFrame:
        """Return the ``error_code`` and ``message`` for each shop whose strict export was aborted for this request."""
        outcomes = STRICT_OUTCOMES.read(store).where(
            f"request_id = {self._id} AND outcome = 'aborted'"
        )
        return outcomes.select("shop_id", "error_code", "message")

    def _for_shops(self, shops: DataFrame) -> DataFrame:
        row = F.from_json(
            F.lit(json.dumps(self._row | {"request_id": self._id})),
            SCHEMAS["export_requests"],
        )
        row = row.dropFields("shop_id").withField(
            "requested_at", F.timestamp_micros(F.lit(self._id))
        )
        return shops.select("shop_id", row.alias("request")).select(
            "shop_id", "request.*"
        )


def _as_table_row(request: Mapping[str, Any]) -> dict[str, Any]:
    """Convert the request to an ``export_requests`` row. Secrets are masked because Spark logs its query plans."""
    options = dict(request.get("connection_info", {}))
    file_info = request.get("file_info", {})
    row = {
        name: _as_text(file_info.get(name))
        for name in ("request_type", "output_compressed")
    }
    for name in _FILTER_LISTS:
        raw_filters = options.pop(name, None) or []
        filters = (
            json.loads(raw_filters) if isinstance(raw_filters, str) else raw_filters
        )
        row[name] = [
            {"name": entry.get("filter"), "value": _as_text(entry.get("value"))}
            for entry in filters
        ]
    masked = {
        name: "***" for name in requests.SECRET_OPTIONS if _as_text(options.get(name))
    }
    row["connection_info"] = [
        {"name": name, "value": _as_text(value)}
        for name, value in (options | masked).items()
    ]
    return row


def _as_text(value: Any) -> str | None:
    if isinstance(value, list):
        return ",".join(map(_as_text, value))
    return value if value is None or isinstance(value, str) else json.dumps(value)
