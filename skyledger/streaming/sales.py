"""Streaming materialized views over ticket purchase requests.

Each view aggregates the stream by the raw request arguments, case-insensitively. Static tables are
joined only to the few aggregates that a micro-batch has updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, struct, window

from skyledger.operators.changes.ticketing import sold_seats
from skyledger.sources.database import Database
from skyledger.sources.literals import literal_table
from skyledger.streaming.feeds import FileStreamSource
from skyledger.streaming.live import LiveTables, Update
from skyledger.streaming.requests import first_deliveries


class TicketDemand(LiveTables):
    """Maintains `demand`: purchase request counts and fares per UTC hour and known destination."""

    keys = {"demand": ["hour_start", "airport_id"]}

    def __init__(self, db: Database, source: FileStreamSource, target: str):
        super().__init__(source, target)
        self.db = db

    def stream(self) -> DataFrame:
        return (
            _read_purchases(self.feed, "requested_at", "airport_id")
            .groupBy(
                window("requested_at", "1 hour"), lower("airport_id").alias("named")
            )
            .agg(count("*").alias("num_requests"), F.sum("cost").alias("fare_total"))
        )

    def initial(self) -> dict[str, DataFrame]:
        schema = "hour_start timestamp, airport_id string, num_requests bigint, fare_total bigint"
        return {"demand": literal_table(self.spark, [], schema)}

    def update(self, batch: DataFrame) -> Update:
        demand = batch.join(
            self.db.airports, expr("named = lower(airport_id)")
        ).selectExpr(
            "window.start AS hour_start", "airport_id", "num_requests", "fare_total"
        )
        return Update(merge={"demand": demand})


class SeatClaims(LiveTables):
    """Maintains `seat_map`: the earliest request and the request count for each unsold seat.

    The static `flights` and their `sold` seats are written once, keyed by the lowercase flight ID
    used to match requests.
    """

    keys = {"seat_map": ["flight_id", "seat_number"]}
    subject = ["named"]

    def __init__(self, db: Database, source: FileStreamSource, target: str):
        super().__init__(source, target)
        self.db = db

    def stream(self) -> DataFrame:
        return (
            _read_purchases(self.feed, "flight_id", "seat_number")
            .groupBy(
                lower("flight_id").alias("named"), lower("seat_number").alias("seat")
            )
            .agg(
                F.min(struct("request_seq", "ticket_id", "person_id")).alias(
                    "earliest"
                ),
                count("*").alias("num_claims"),
            )
        )

    def initial(self) -> dict[str, DataFrame]:
        schema = (
            "flight_id string, seat_number string, request_seq bigint, ticket_id string, "
            "person_id string, num_claims bigint"
        )
        join_key_expr = "lower(carrier) AS named"
        return {
            "flights": self.db.flights.selectExpr(
                "flight_id AS carrier", join_key_expr
            ),
            "sold": sold_seats(self.db).distinct().selectExpr("*", join_key_expr),
            "seat_map": literal_table(self.spark, [], schema),
        }

    def update(self, batch: DataFrame) -> Update:
        flights, sold = self.concerning(batch, "flights", "sold")
        claims = (
            batch.join(flights, "named")
            .join(sold, ["carrier", "seat"], "left_anti")
            .selectExpr(
                "carrier AS flight_id",
                "seat AS seat_number",
                "earliest.*",
                "num_claims",
            )
        )
        return Update(merge={"seat_map": claims})


def _read_purchases(source: FileStreamSource, *required_columns: str) -> DataFrame:
    purchases = (
        source.rows()
        .where("operation = 'purchase_ticket_and_seat'")
        .dropna(subset=required_columns)
    )
    columns = ("request_seq", "ticket_id", "person_id", "cost", *required_columns)
    return first_deliveries(purchases.select(*columns))
