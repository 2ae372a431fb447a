"""Detect duplicate patient records.

Exact matching links each record to the lowest id that shares its key. A key shared by n records
gives n - 1 edges, with the same connected components as all pairs. In scored matching, the lowest
id may be a different person, so further representatives are chosen until no more are needed.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    day,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    month,
    nullif,
    sha2,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
    year,
)

from wardbook.functions.labels import GENDERS
from wardbook.functions.logic import any_null, any_of
from wardbook.functions.similarity import (
    date_similarity,
    equality,
    normalize_name,
    name_similarity,
    normalize_phone,
    deletion_variants,
)
from wardbook.functions.text import normalize_text, to_canonical_value
from wardbook.operators.components import connected_components
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.operators.representatives import link_through_representatives
from wardbook.sources.scratch import materialize

# Placeholder entered when the real birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Each rule lists its exact-match fields and one optional fuzzy field that may contain a typo. Any
# one rule is sufficient. Sharing only a last name and phone, as a household does, satisfies none.
# A typo in a birth date leaves either the year or the month and day intact. Rules on those parts
# compare the two records directly, even if an older relative has the same name and email.
MATCH_RULES = {
    "email_and_first_name": (("email",), "first_name"),
    "email_birth_year_and_first_name": (("email", "birth_year"), "first_name"),
    "email_birthday_and_first_name": (("email", "birthday"), "first_name"),
    "email_birth_and_last_name": (("email", "born"), "last_name"),
    "birth_and_names": (("born", "last_name"), "first_name"),
    "names_and_birth": (("born", "first_name"), "last_name"),
    "birth_and_swapped_names": (("born", "lesser_name", "greater_name"), None),
    "phone_birth_and_first_name": (("phone", "born"), "first_name"),
    "phone_names_and_birth_year": (("phone", "birth_year", "first_name"), "last_name"),
    "phone_names_and_birthday": (("phone", "birthday", "first_name"), "last_name"),
}

# Per field: the similarity function, and the agreement and disagreement weights added to the match
# log odds. The weights are hand-tuned. A matching email is strong evidence and a different one is
# weak, since people change addresses. For gender, the reverse is true.
SCORED_FIELDS = {
    "email": (equality, 12, -1),
    "born": (date_similarity, 9, -4),
    "phone": (equality, 8, -1),
    "last_name": (name_similarity, 6, -2),
    "first_name": (name_similarity, 5, -4),
    "gender": (equality, 0.5, -3),
}
PRIOR_LOG_ODDS = -14
# Households share these fields, so they add no positive weight when birth dates clearly differ.
HOUSEHOLD_FIELDS = ("email", "phone")


def duplicate_patient_groups(patients: DataFrame) -> DataFrame:
    """Return the lowest id and the size of each patient's duplicate group.

    Two records are linked if they have the same email, or the same names and birth date. Groups
    are the transitive closure of these links.
    """
    email, first_name, last_name = (
        nullif(normalize_text(name), lit(""))
        for name in ("email", "first_name", "last_name")
    )
    # The length prefix marks the boundary between the names. Any null part makes the key null.
    birth_date = col("date_of_birth").cast("string")
    person_key = concat(
        birth_date, lit("/"), length(first_name), lit("/"), first_name, last_name
    )
    match_keys = [email.alias("email"), person_key.alias("person")]
    keyed_df = patients.unpivot("patient_id", match_keys, "rule", "key")
    groups = _group_linked_nodes(
        _link_to_lowest_id(keyed_df).select("patient_id", "first_id")
    )
    return patients.join(groups, col("patient_id") == col("node"), "left").select(
        "patient_id",
        coalesce("master_patient_id", "patient_id").alias("master_patient_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def match_similar_patients(patients: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return scored pairs of patient records that are likely duplicates.

    Names are compared ignoring case, accents and punctuation, and phones by digits only. Two
    records match if they satisfy one of the `MATCH_RULES` and reach `min_score`. In each pair,
    `patient_id_a` is the earlier record and `patient_id_b` the later. Records are linked through
    representatives, so a group of n gives about n pairs, with the same connected components as
    all matches. An exact duplicate is paired only with the earliest identical record.

    `matched_on` lists the satisfied rules. `score` ranges from `min_score` to 1 and combines all
    the `SCORED_FIELDS` that are non-null in both records.
    """
    profiles = materialize(_build_match_profiles(patients))
    blocking_keys = [
        _blocking_key(*fields).alias(rule) for rule, fields in MATCH_RULES.items()
    ]
    matchable = profiles.where(
        any_of(block["key"].isNotNull() for block in blocking_keys)
    )
    record_hash = sha2(to_json(struct(*SCORED_FIELDS)), 256).alias("all_fields")
    exact_duplicates = materialize(
        _link_to_lowest_id(
            matchable.unpivot("patient_id", [record_hash], "rule", "key")
        )
    )
    block_members = (
        matchable.join(exact_duplicates, "patient_id", "anti")
        .unpivot("patient_id", blocking_keys, "rule", "entry")
        .select("patient_id", "rule", "entry.*")
    )
    # Most blocks hold a single record, so drop those before exploding the deletion variants.
    # Identical strings share every variant, so only a prefixed exact-match variant pairs them.
    exact_variant = concat(lit("="), "text")
    variants = array_append(
        array_distinct(deletion_variants(col("text"))), exact_variant
    )
    discriminator = when(col("variant") == exact_variant, col("patient_id")).otherwise(
        xxhash64("text")
    )
    variant_blocks = (
        materialize(_filter_shared_keys(block_members).select(*block_members.columns))
        .withColumn("variant", explode(variants))
        .select(xxhash64("rule", "key", "variant"), "patient_id", discriminator)
        .toDF("block", "id", "kind")
    )
    block_flags = variant_blocks.groupBy("block").agg(
        (F.min("kind") < F.max("kind")).alias("mixed")
    )
    candidates = join_skewed_to_aggregate(
        variant_blocks.drop("kind"), block_flags.where("mixed"), ["block"], "semi"
    )

    def score_and_filter(pairs: DataFrame) -> DataFrame:
        swapped_names = {"first_name": "last_name", "last_name": "first_name"}
        score = F.round(
            1
            / (1 + exp(-greatest(_match_log_odds({}), _match_log_odds(swapped_names)))),
            4,
        )
        scored_pairs = _with_profiles(pairs, profiles).select(
            *pairs.columns, score.alias("score")
        )
        return scored_pairs.where(col("score") >= min_score)

    links = link_through_representatives(candidates, score_and_filter)
    exact_links = score_and_filter(
        exact_duplicates.select("first_id", "patient_id").toDF("a", "b")
    )
    matched_rules = (
        when(_satisfies_rule(*MATCH_RULES[rule]), rule) for rule in sorted(MATCH_RULES)
    )
    return (
        _with_profiles(links, profiles)
        .select(*links.columns, concat_ws(", ", *matched_rules))
        .union(exact_links.select("*", lit("all_fields")))
        .toDF("patient_id_a", "patient_id_b", "score", "matched_on")
    )


def with_match_groups(pairs: DataFrame) -> DataFrame:
    """Add the `master_patient_id` and `group_size` of each matched pair's duplicate group."""
    pairs = materialize(pairs)
    groups = _group_linked_nodes(pairs.select("patient_id_a", "patient_id_b"))
    return pairs.join(groups, col("patient_id_b") == col("node")).drop("node")


def conflicting_groups(members: DataFrame, today: date) -> DataFrame:
    """Return the `master_patient_id` of each duplicate group that likely contains several people.

    A group conflicts if its known birth dates differ by more than a typo, or if both its birth
    dates and its first names differ.
    """
    birth_date = known_birth_date(today)
    first_name = nullif(normalize_text("first_name"), lit(""))
    earliest = F.min(birth_date)
    latest = F.max(birth_date)
    first_names_differ = F.min(first_name) != F.max(first_name)
    has_conflict = (earliest != latest) & (
        first_names_differ | (date_similarity(earliest, latest) == 0)
    )
    groups = members.groupBy("master_patient_id").agg(has_conflict.alias("conflict"))
    return groups.where("conflict").drop("conflict")


def known_birth_date(today: date) -> Column:
    """Return the birth date, or null if it is the placeholder or in the future."""
    birth_date = col("date_of_birth")
    return when(
        (birth_date != PLACEHOLDER_BIRTH_DATE) & (birth_date <= today), birth_date
    )


def _filter_shared_keys(keyed_df: DataFrame) -> DataFrame:
    """Keep rows whose `rule` and `key` several patients share, adding the lowest id as `first_id`."""
    keyed_df = keyed_df.dropna(subset="key")
    duplicate_keys = (
        keyed_df.groupBy("rule", "key")
        .agg(
            F.min("patient_id").alias("first_id"), F.max("patient_id").alias("last_id")
        )
        .where(col("first_id") < col("last_id"))
    )
    return join_skewed_to_aggregate(keyed_df, duplicate_keys, ["rule", "key"], "inner")


def _link_to_lowest_id(keyed_df: DataFrame) -> DataFrame:
    return _filter_shared_keys(keyed_df).where(col("patient_id") != col("first_id"))


def _group_linked_nodes(links: DataFrame) -> DataFrame:
    """Return each linked `node` with the lowest id and the size of its connected component."""
    members = materialize(connected_components(links.toDF("node", "neighbour")))
    groups = members.groupBy("component").agg(
        F.min("node").alias("master_patient_id"), count("*").alias("group_size")
    )
    return join_skewed_to_aggregate(members, groups, ["component"], "inner").drop(
        "component"
    )


def _with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join the profiles of patients `a` and `b` as the structs `one` and `other`."""
    for id_column, struct_column in (("a", "one"), ("b", "other")):
        pairs = pairs.join(
            profiles.select("patient_id", struct("*")).toDF(id_column, struct_column),
            id_column,
        )
    return pairs


def _build_match_profiles(patients: DataFrame) -> DataFrame:
    """Normalize the fields used for matching, replacing blanks and placeholders with null."""
    has_full_name = isnotnull("first_name") & isnotnull("last_name")
    return patients.select(
        "patient_id",
        normalize_name("first_name").alias("first_name"),
        normalize_name("last_name").alias("last_name"),
        nullif("date_of_birth", lit(PLACEHOLDER_BIRTH_DATE)).alias("born"),
        to_canonical_value(trim("gender"), GENDERS).alias("gender"),
        normalize_phone("contact_number").alias("phone"),
        when(col("email").contains("@"), normalize_text(trim("email"))).alias("email"),
    ).withColumns(
        {
            "birth_year": year("born"),
            "birthday": month("born") * 100 + day("born"),
            "lesser_name": when(has_full_name, least("first_name", "last_name")),
            "greater_name": when(has_full_name, greatest("first_name", "last_name")),
        }
    )


def _blocking_key(exact_fields: tuple[str, ...], fuzzy_field: str | None) -> Column:
    """Build a struct of the hashed exact-match fields (`key`) and the fuzzy field (`text`)."""
    text = col(fuzzy_field) if fuzzy_field else lit("")
    key = when(~any_null(exact_fields) & text.isNotNull(), xxhash64(*exact_fields))
    return struct(key.alias("key"), text.alias("text"))


def _satisfies_rule(exact_fields: tuple[str, ...], fuzzy_field: str | None) -> Column:
    """Check whether the structs `one` and `other` satisfy a match rule."""
    is_exact_match = ~any_of(
        col(f"one.{name}") != col(f"other.{name}") for name in exact_fields
    )
    if not fuzzy_field:
        return is_exact_match
    left = col(f"one.{fuzzy_field}")
    right = col(f"other.{fuzzy_field}")
    return is_exact_match & (
        (left == right)
        | arrays_overlap(deletion_variants(left), deletion_variants(right))
    )


def _match_log_odds(field_mapping: Mapping[str, str]) -> Column:
    """Compute the log odds that the structs `one` and `other` are the same person.

    Fields are compared by name, unless `field_mapping` selects a different field of `other`.
    """
    log_odds = lit(PRIOR_LOG_ODDS)
    birth_dates = (col("one.born"), col("other.born"))
    birth_dates_conflict = (birth_dates[0] != birth_dates[1]) & (
        date_similarity(*birth_dates) == 0
    )
    for name, (similarity, agree_weight, disagree_weight) in SCORED_FIELDS.items():
        left = col(f"one.{name}")
        right = col(f"other.{field_mapping.get(name, name)}")
        weight = disagree_weight + (agree_weight - disagree_weight) * similarity(
            left, right
        )
        if name in HOUSEHOLD_FIELDS:
            weight = when(birth_dates_conflict, least(weight, lit(0))).otherwise(weight)
        log_odds += when(left.isNotNull() & right.isNotNull(), weight).otherwise(0)
    return log_odds
