"""Impute a participant's missing id or name from other plays in the same game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.common import has_multiple_values
from lastfive.functions.events import is_participant, participants
from lastfive.functions.weights import milli_as_wins
from lastfive.operators.partitions import splittable
from lastfive.scoring.ledger import weighted_labels
from lastfive.scoring.situations import clutch_plays
from lastfive.sources.schemas import PLAY_KEY

_SLOT_KEY = [*PLAY_KEY, "slot"]


def recover_participants(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Return one imputed row per slot that has a name but no id, or a registered id but no name.

    A missing id is filled if the exact name maps to a single id in that game, and otherwise stays
    null. A missing name is filled with the id's most frequent spelling in the game (ties broken by
    code point order), falling back to its registered name. `ewpa_at_stake` is the clutch credit
    excluded from the overall leaderboard because of the missing value. Duplicate plays count once.
    """
    player_id = F.col("player_id")
    player_name = F.col("player_name")
    slots = plays.select(*PLAY_KEY, F.inline(participants()))
    player_lookup = players.select("player_id", "full_name")
    missing_ids = (
        slots.where(player_id.isNull() & player_name.isNotNull())
        .drop("player_id")
        .distinct()
    )
    missing_names = (
        slots.where(player_name.isNull())
        .drop("player_name")
        .join(player_lookup, "player_id")
    )

    name_counts = (
        slots.where(player_name.isNotNull() & is_participant("player_id"))
        .distinct()
        .groupBy("game_id", "player_id", "player_name")
        .count()
    )
    id_lookup = name_counts.groupBy("game_id", "player_name").agg(
        F.when(~has_multiple_values("player_id"), F.min(player_id)).alias("player_id")
    )
    name_lookup = name_counts.groupBy("game_id", "player_id").agg(
        F.min_by(player_name, F.struct(-F.col("count"), player_name)).alias(
            "player_name"
        )
    )
    imputed_ids = missing_ids.join(
        splittable(id_lookup), ["game_id", "player_name"], "left"
    )
    imputed_names = (
        missing_names.distinct()
        .join(splittable(name_lookup), ["game_id", "player_id"], "left")
        .withColumn("player_name", F.coalesce(player_name, "full_name"))
        .drop("full_name")
    )
    return (
        imputed_ids.withColumn("missing", F.lit("id"))
        .unionByName(imputed_names.withColumn("missing", F.lit("name")))
        .join(_slot_credits(plays), _SLOT_KEY, "left")
        .select(
            *_SLOT_KEY,
            "missing",
            player_id,
            player_name,
            (player_id.isNotNull() & player_name.isNotNull()).alias("is_recovered"),
            milli_as_wins(F.zeroifnull("weight_milli")).alias("ewpa_at_stake"),
        )
    )


def _slot_credits(plays: DataFrame) -> DataFrame:
    """Sum label weights per participant slot of each deduplicated clutch play."""
    return (
        weighted_labels(clutch_plays(plays))
        .select(
            *PLAY_KEY,
            F.col("credited_slot").alias("slot"),
            "event_type",
            "weight_milli",
        )
        .distinct()
        .groupBy(*_SLOT_KEY)
        .agg(F.sum("weight_milli").alias("weight_milli"))
    )
