"""Fuzzy matching of hiring records to employees whose crosswalk link is missing.

To avoid comparing all record pairs, each side is first deduplicated by name. Names are then blocked
on last name, two of their rarest letters and compatible lengths. This is the prefix filter from
set-similarity joins, and it has no false negatives: a ratio of 0.6 requires shared letters totalling
at least 3/10 of the combined length, so the two rarest must fall within a prefix of each name
when its letters are sorted by rarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    instr,
    length,
    lit,
    min_by,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crewlens.functions.names import MATCH_THRESHOLD, first_token, is_match, last_token
from crewlens.functions.reuse import evaluate_once
from crewlens.functions.similarity import similarity_ratio
from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.sizes import get_shuffle_partitions

# A common last name is split into tiles of about this many distinct first names from each side.
NAMES_PER_TILE = 1000

# Latin letters from least to most frequent in first names. The order affects performance only.
_LETTERS_BY_FREQUENCY = "qxwzfpvgbjkucdmythsolrniea"
_LETTER_CLASSES = 62
# Sentinel for the second letter when names are short enough to match on a single shared letter.
_NO_LETTER = _LETTER_CLASSES


def suggest_links(
    bridge: DataFrame, ats: DataFrame, names_per_tile: int = NAMES_PER_TILE
) -> DataFrame:
    """Return the best unlinked candidate and the match count (`options`) per unlinked employee.

    A candidate needs an exact match on last name and a fuzzy match on first name. Candidates are
    ranked by highest score, with ties broken by smallest id.
    """
    unlinked_employees = lookup_join(
        bridge, ats.select("candidate_id"), "candidate_id", "left_anti"
    )
    unlinked_candidates = ats.join(
        bridge.select("candidate_id").distinct(), "candidate_id", "left_anti"
    )
    people = materialize_table(
        _parse_names(
            unlinked_employees, "employee_id", "true_name", is_candidate=False
        ).union(
            _parse_names(
                unlinked_candidates, "candidate_id", "candidate_name", is_candidate=True
            )
        )
    )
    names = people.groupBy("is_candidate", "surname", "given").agg(
        count("*").alias("bearers"), F.min("id").alias("first_id")
    )
    best_matches = (
        _find_candidate_pairs(_with_tiles(names, names_per_tile))
        .withColumn(
            "name_match_score", evaluate_once(similarity_ratio("given", "typed"))
        )
        .where(is_match())
        .groupBy(_full_name())
        .agg(
            min_by("first_id", struct(-col("name_match_score"), "first_id")).alias(
                "candidate_id"
            ),
            F.max("name_match_score").alias("name_match_score"),
            F.sum("bearers").alias("options"),
        )
    )
    employees = people.where(~col("is_candidate")).select(
        col("id").alias("employee_id"), _full_name()
    )
    return lookup_join(employees, best_matches, "full_name", "inner").drop("full_name")


def _parse_names(
    df: DataFrame, id_column: str, name_column: str, is_candidate: bool
) -> DataFrame:
    return df.select(
        lit(is_candidate).alias("is_candidate"),
        col(id_column).alias("id"),
        first_token(name_column).alias("given"),
        last_token(name_column).alias("surname"),
    )


def _full_name() -> Column:
    return concat("given", lit(" "), "surname").alias("full_name")


def _with_tiles(names: DataFrame, names_per_tile: int) -> DataFrame:
    """Keep last names present on both sides, and add each side's tile count and length bands.

    `band` is the first name's length rounded down to two significant bits: 1, 2, 3, 4, 6, 8, 12...
    """
    dropped_bits = "greatest(length(bin(length(given))) - 2, 0)"
    band = expr(f"shiftleft(shiftright(length(given), {dropped_bits}), {dropped_bits})")
    names = names.withColumn("band", band)
    side_filters = {
        "employee": ~col("is_candidate"),
        "candidate": col("is_candidate"),
    }.items()
    tiling = (
        names.groupBy("surname")
        .agg(
            *(
                ceil(count_if(condition) / names_per_tile).alias(f"{side}_tiles")
                for side, condition in side_filters
            ),
            *(
                collect_set(when(condition, band)).alias(f"{side}_bands")
                for side, condition in side_filters
            ),
        )
        .where((col("employee_tiles") > 0) & (col("candidate_tiles") > 0))
    )
    return lookup_join(names, tiling, "surname", "inner", spread_by="given")


def _join_on_signatures(names: DataFrame) -> DataFrame:
    """Join employee (`e`) and candidate (`c`) names, producing one row per shared signature."""
    tile_and_band_columns = (
        "employee_tile",
        "candidate_tile",
        "employee_band",
        "candidate_band",
    )
    blocking_keys = ["surname", *tile_and_band_columns, "first", "second"]
    # The join is CPU-bound despite its small input, so its partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(names)
    employees = _build_signatures(
        names.where(~col("is_candidate")), "employee", "candidate"
    )
    candidates = _build_signatures(
        names.where(col("is_candidate")), "candidate", "employee"
    )
    return (
        employees.repartition(num_partitions, *blocking_keys)
        .alias("e")
        .join(
            candidates.repartition(num_partitions, *blocking_keys).alias("c"),
            blocking_keys,
        )
    )


def _find_candidate_pairs(names: DataFrame) -> DataFrame:
    """Return each employee-candidate name pair that could reach the threshold, exactly once."""
    # Apart from one occurrence of `first`, the names share no letter rarer than `second`.
    is_rarest_signature = expr(
        """((e.letters & c.letters & ~shiftleft(1L, first)) | (e.doubled & c.doubled))
           & (shiftleft(1L, second) - 1) = 0"""
    )
    max_overlap = expr("""least(e.most, c.most,
                 e.size - bit_count(e.letters & ~c.letters),
                 c.size - bit_count(c.letters & ~e.letters))""")
    can_reach_threshold = (
        2 * max_overlap / (col("e.size") + col("c.size")) >= MATCH_THRESHOLD
    )
    return (
        _join_on_signatures(names)
        .where(is_rarest_signature & can_reach_threshold)
        .select(
            "surname",
            "e.given",
            col("c.given").alias("typed"),
            "c.bearers",
            "c.first_id",
        )
    )


def _build_signatures(names: DataFrame, side: str, other_side: str) -> DataFrame:
    """Explode each name by the other side's bands and tiles, and by two-letter signature.

    A signature is a pair of letters that could be the rarest shared with a matching name.
    `letters` and `doubled` are bitmasks of the letters that occur at least once and at least twice.
    `most` is an upper bound on the number of matching characters for that signature.
    """
    sorted_letters = col("ordered")
    name_length = col("size")
    max_overlap = col("most")
    first = col("first")
    second = col("second")
    min_other_length = col(f"{other_side}_band")
    to_bitmask_sql = (
        "aggregate({}, 0L, (bits, class) -> bits | shiftleft(1L, class))".format
    )
    name_features = {
        "size": length("given"),
        "letters": expr(to_bitmask_sql("ordered")),
        "doubled": expr(
            to_bitmask_sql(
                "filter(ordered, (class, at) -> class = get(ordered, at + 1))"
            )
        ),
    }
    remaining_letters = F.slice(
        sorted_letters,
        array_position(sorted_letters, first).cast("int") + 1,
        name_length,
    )
    suffix_length = (
        name_length
        - array_position(sorted_letters, second)
        + (first != second).cast("int")
    )
    return (
        names.withColumn(
            "ordered", sort_array(transform(split("given", ""), _letter_class))
        )
        .withColumns(name_features)
        .withColumn(f"{other_side}_band", explode(f"{other_side}_bands"))
        # Length filter: every name in a band is shorter than twice the band's minimum length.
        .where(
            4 * min_other_length / (name_length + 2 * min_other_length)
            >= MATCH_THRESHOLD
        )
        .withColumn("first", explode(array_distinct(sorted_letters)))
        .withColumn(
            "second",
            explode(array_append(array_distinct(remaining_letters), _NO_LETTER)),
        )
        .withColumn("most", when(second == _NO_LETTER, 1).otherwise(1 + suffix_length))
        .where(
            2 * max_overlap / (name_length + greatest(max_overlap, min_other_length))
            >= MATCH_THRESHOLD
        )
        .withColumnRenamed("band", f"{side}_band")
        .withColumn(f"{side}_tile", pmod(xxhash64("given"), f"{side}_tiles"))
        .withColumn(
            f"{other_side}_tile", explode(expr(f"sequence(0, {other_side}_tiles - 1)"))
        )
    )


def _letter_class(character: Column) -> Column:
    """Map a character to a frequency class, 0 (rarest) to 61. Those outside a-z share the lowest."""
    num_other_classes = _LETTER_CLASSES - len(_LETTERS_BY_FREQUENCY)
    position = instr(lit(_LETTERS_BY_FREQUENCY), character)
    return when(position > 0, position + (num_other_classes - 1)).otherwise(
        F.ascii(character) % num_other_classes
    )
