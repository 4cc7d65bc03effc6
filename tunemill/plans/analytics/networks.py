"""Connected components of artists linked by shared credits or shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.text import stripped_pieces
from tunemill.operators.components import connected_components
from tunemill.operators.gaps import filter_complete_rows, normalize_nulls
from tunemill.operators.texts import with_name_key
from tunemill.plans.analytics.awards import CREDIT_SEPARATOR
from tunemill.runtime import materialize
from tunemill.sources.replies import get_successful_lookups

# IDs and names are nodes in the same graph, so prefix them to avoid collisions.
_ID_PREFIX, _NAME_PREFIX = "id:", "name:"


def find_collaboration_groups(tracks: DataFrame) -> DataFrame:
    """Assign each credited artist to a connected component, labelled by its minimum artist key.

    Linking each artist on a track to the first one gives the same components as linking all pairs.
    """
    artists_df = filter_complete_rows(tracks.select("artists")).distinct()
    credits_df = artists_df.select(
        stripped_pieces(F.lower("artists"), CREDIT_SEPARATOR).alias("names")
    )
    edges_df = materialize(
        credits_df.selectExpr("get(names, 0) AS lead", "explode(names) AS name")
    )
    components_df = connected_components(edges_df.select("name").distinct(), edges_df)
    return components_df.toDF("artist_key", "group_key", "group_size")


def group_ids_by_shared_names(lookups: DataFrame) -> DataFrame:
    """Group artist IDs that share a name or alias, directly or transitively.

    The graph is bipartite, linking IDs to names, so a common name adds one edge per ID instead of
    one per pair of IDs.
    """
    responses_df = get_successful_lookups(lookups).selectExpr(
        "reply.id",
        "array_append(coalesce(reply.aliases.name, array()), reply.name) AS names",
    )
    artists_df = materialize(
        normalize_nulls(responses_df, ["id"])
        .dropna(subset="id")
        .select(F.concat(F.lit(_ID_PREFIX), F.lower("id")).alias("id"), "names")
    )
    names_df = with_name_key(artists_df.withColumn("name", F.explode("names")), "name")
    edges_df = names_df.select("id", F.concat(F.lit(_NAME_PREFIX), "name_key"))
    components_df = connected_components(artists_df.select("id").distinct(), edges_df)
    id_start = len(_ID_PREFIX) + 1
    return components_df.selectExpr(
        f"substr(member, {id_start}) AS artist_id",
        f"substr(group_label, {id_start}) AS group_id",
        "group_size",
    )
