"""Apply weights to clutch play labels and attribute the credits to players."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.functions import weights
from lastfive.functions.events import PLAYER_SLOTS, participants
from lastfive.operators.ranking import top_n
from lastfive.rules import STANDARD, Rules
from lastfive.scoring.classify import classify, explode_labels
from lastfive.scoring.situations import clutch_plays


def weighted_labels(clutch_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return one row per clutch play and label, with its `weight_milli` and `credited_slot`."""
    return explode_labels(classify(clutch_df, rules)).withColumns(
        {
            "weight_milli": weights.label_weight(rules),
            "credited_slot": weights.label_trait("slot"),
        }
    )


def slot_credit(slot: Column | int) -> Column:
    """Return the label's weight in wins if `slot` is the credited participant slot, otherwise 0."""
    credit_milli = F.when(
        F.col("credited_slot") == slot, F.col("weight_milli")
    ).otherwise(0)
    return weights.milli_as_wins(credit_milli)


def credit_ledger(labels: DataFrame) -> DataFrame:
    """Explode each weighted label into three slot rows, including zero credits and empty slots."""
    return labels.select("*", F.inline(participants())).select(
        "game_id",
        "eventnum",
        "slot",
        "season_type",
        "player_id",
        "player_name",
        slot_credit(F.col("slot")).alias("ewpa"),
        "event_type",
        "homedescription",
        "visitordescription",
        "seconds_remaining",
        "scoremargin",
    )


def player_drilldown(
    clutch_df: DataFrame, player_name: str, rules: Rules = STANDARD
) -> DataFrame:
    """Return ledger rows that match `player_name` exactly, filtering plays before labelling."""
    name_columns = [F.col(f"player{slot}_name") for slot in PLAYER_SLOTS]
    player_plays = clutch_df.where(F.lit(player_name).isin(*name_columns))
    ledger = credit_ledger(weighted_labels(player_plays, rules))
    return ledger.where(F.col("player_name") == player_name)


def drilldown_head(drilldown: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first `limit` drill-down rows in game and event order, numbered by `place`."""
    return top_n(drilldown, ["game_id", "eventnum", "event_type", "slot"], limit)


def attribute(labels: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Attribute each weighted label to its credited participant without building the full ledger.

    Adds `player_id`, `player_name`, `multiplier_tenths` and the phase-weighted `score_units`.
    """

    def get_credited_player_field(field: str) -> Column:
        candidates = F.array(*(f"player{slot}_{field}" for slot in PLAYER_SLOTS))
        return F.try_element_at(candidates, F.col("credited_slot"))

    multiplier = weights.phase_multiplier(rules)
    return labels.withColumns(
        {
            "player_id": get_credited_player_field("id"),
            "player_name": get_credited_player_field("name"),
            "multiplier_tenths": multiplier,
            "score_units": F.col("weight_milli") * multiplier,
        }
    )


def clutch_credits(clutch_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the non-zero player credits for plays already filtered to clutch time."""
    attributed_df = attribute(weighted_labels(clutch_df, rules), rules)
    return attributed_df.where(
        F.col("player_id").isNotNull() & (F.col("weight_milli") != 0)
    )


def player_credits(
    plays: DataFrame, rules: Rules = STANDARD, source: DataFrame | None = None
) -> DataFrame:
    """Compute non-zero clutch credits from raw plays. ID 0, team IDs and null names are kept."""
    return clutch_credits(clutch_plays(plays, rules, source), rules)
