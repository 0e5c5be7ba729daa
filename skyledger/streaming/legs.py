"""A copy of the legs table, updated from a stream of distance corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from skyledger.sources.database import Database
from skyledger.streaming.feeds import FileStreamSource
from skyledger.streaming.live import LiveTables, Update
from skyledger.streaming.requests import first_deliveries

_ENDPOINT_EXPRS = (
    "least(lower(departure), lower(arrival)) AS one_end",
    "greatest(lower(departure), lower(arrival)) AS other_end",
)


class LegDistances(LiveTables):
    """Maintains `legs`, taking each distance from the latest correction for the airport pair.

    A correction is an add_update_leg request with a positive distance, in either direction. The
    latest is the one with the highest `request_seq`, which each leg records as `last_seq` along
    with `num_corrections`. New legs are never inserted.
    """

    keys = {"legs": ["leg_id"]}

    def __init__(self, db: Database, source: FileStreamSource, target: str):
        super().__init__(source, target)
        self.db = db

    def stream(self) -> DataFrame:
        corrections = (
            self.feed.rows()
            .where("operation = 'add_update_leg' AND distance > 0")
            .dropna(subset=["departure", "arrival"])
            .selectExpr("request_seq", "distance", *_ENDPOINT_EXPRS)
        )
        return (
            first_deliveries(corrections)
            .groupBy("one_end", "other_end")
            .agg(
                max_by("distance", "request_seq").alias("distance"),
                F.max("request_seq").alias("last_seq"),
                count("*").alias("num_corrections"),
            )
        )

    def initial(self) -> dict[str, DataFrame]:
        default_exprs = ("bigint(NULL) AS last_seq", "0L AS num_corrections")
        return {"legs": self.db.legs.selectExpr("*", *default_exprs)}

    def update(self, batch: DataFrame) -> Update:
        legs = self.db.legs.selectExpr("* EXCEPT (distance)", *_ENDPOINT_EXPRS)
        corrected_legs = legs.join(batch, ["one_end", "other_end"]).select(
            *self.db.legs.columns, "last_seq", "num_corrections"
        )
        return Update(merge={"legs": corrected_legs})
