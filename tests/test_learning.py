"""Tests for learned models: data leakage, model reuse and generalization to unseen input."""

import json
import random
import re
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from placeknit.jobs.model_training import train_pair_model
from placeknit.learning import learned_matching, zones
from placeknit.learning.address_fields import (
    FIELDS,
    AddressModel,
    label_well_formed_addresses,
)
from placeknit.learning.learned_matching import select_pairs_for_review
from placeknit.learning.pair_model import (
    PairModel,
    with_comparison_fields,
    with_features,
)
from placeknit.learning.rules import is_held_out
from placeknit.operators.evaluation import get_majority_verdicts
from placeknit.operators.joins import BROADCAST_BYTES_SETTING
from placeknit.operators.lineage import checkpoint
from placeknit.operators.profiling import estimate_distinct_locations
from placeknit.operators.reporting import estimate_match_rates
from placeknit.plans import inputs, learned
from placeknit.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.brute_force.data import ReferenceData
from tests.brute_force.guarantees import roc_area
from tests.brute_force.values import group_by
from tests.support import check_query, configured, collect_rows


@pytest.fixture(scope="module")
def reviewed(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    input_dfs = with_comparison_fields(
        inputs.incoming(spark, data_dir), "row_id"
    ), with_comparison_fields(inputs.master(spark, data_dir), "master_row")
    return checkpoint(
        with_features(
            get_majority_verdicts(inputs.reviews(spark, data_dir)), *input_dfs
        )
    )


def test_saved_model_is_independent_of_held_out_labels(spark, reviewed, tmp_path):
    scored_df = train_pair_model(reviewed, str(tmp_path))
    flipped_df = reviewed.withColumn(
        "verdict", F.col("verdict") != is_held_out()
    ).repartition(5)
    assert PairModel.load(spark, str(tmp_path / "model")) == PairModel.fit(flipped_df)

    metrics = json.loads(spark.read.text(str(tmp_path / "quality")).first()[0])
    held_out_rows = collect_rows(
        scored_df.filter("held_out").select("probability", "verdict").dropna()
    )
    assert (metrics["pairs"], metrics["roc_area"]) == (
        len(held_out_rows),
        pytest.approx(roc_area(held_out_rows), abs=1e-3),
    )


def test_pairs_selected_for_review_have_higher_error_rate(reviewed):
    train_df = reviewed.filter(F.col("row_id") % 4 == 0)
    scored_df = reviewed.withColumns(
        {"probability": PairModel.fit(train_df).probability(), "customer_id": F.lit(0)}
    ).dropna()
    selected_df = select_pairs_for_review(scored_df, train_df, budget=50).select(
        "row_id", "master_row"
    )
    error_rate = F.avg(
        ((F.col("probability") >= 0.5) != F.col("verdict")).cast("double")
    )
    assert selected_df.count() == 50
    assert (
        scored_df.join(selected_df, selected_df.columns).agg(error_rate).first()[0]
        > 2 * scored_df.agg(error_rate).first()[0]
    )


def test_address_model_generalizes_to_undelimited_addresses(frame):
    # The addresses are synthetic. The test set has unseen street names and no delimiters around its notes.
    rng = random.Random(0)

    def generate_address():
        street = (
            rng.choice(["", "N ", "West "])
            + "".join(rng.choices("aeklmor", k=7))
            + rng.choice([" St", " Road", " AVE"])
        )
        unit = rng.choice(
            [None, None, f"Suite {rng.randrange(200)}", f"#{rng.randrange(200)}"]
        )
        notes = rng.choice(
            [
                None,
                "ring twice",
                f"dock {rng.randrange(9)} only",
                "use the west door then ring twice",
            ]
        )
        return str(rng.randrange(1, 9000)), street, unit, notes

    train_addresses = [
        " ".join(filter(None, (*parts[:3], parts[3] and f"({parts[3]})")))
        for parts in (generate_address() for _ in range(500))
    ]
    test_addresses = {
        " ".join(filter(None, parts)): parts
        for parts in (generate_address() for _ in range(300))
    }
    model = AddressModel.fit(
        label_well_formed_addresses(
            frame([(text,) for text in [*train_addresses, None, ""]], "text string"),
            "text",
        )
    )
    parsed_rows = collect_rows(
        model.split(
            frame([(text,) for text in test_addresses], "text string"), "text"
        ).select("text", *FIELDS)
    )
    assert (
        fmean(test_addresses[text] == tuple(fields) for text, *fields in parsed_rows)
        >= 0.95
    )


def test_address_model_held_out_accuracy_with_and_without_punctuation(spark, data_root):
    labels_df = read_table(spark, str(data_root / "sf0.01"), "labelled_addresses")
    is_test_row = F.xxhash64("street_address") % 4 == 0
    model = AddressModel.fit(labels_df.filter(~is_test_row))
    test_df = labels_df.filter(is_test_row).dropna(subset="street")
    forms = F.array(
        "street_address", F.regexp_replace("street_address", r"\p{Punct}", "")
    )
    cases_df = test_df.select(
        F.posexplode(forms).alias("form", "text"), F.array(*FIELDS).alias("truth")
    )
    parsed_rows = collect_rows(
        model.split(cases_df, "text").select("form", "truth", F.array(*FIELDS))
    )

    def normalize_fields(parts):
        return [re.sub(r"\W", "", part or "") for part in parts]

    original_accuracy, unpunctuated_accuracy = (
        fmean(
            normalize_fields(a) == normalize_fields(b)
            for form, a, b in parsed_rows
            if form == target_form
        )
        for target_form in (0, 1)
    )
    assert original_accuracy > 0.9 and unpunctuated_accuracy > 0.8


def test_address_model_retains_full_vocabulary(spark):
    # Generate a unique synthetic street name for each row.
    street = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    columns = {name: F.lit(None).cast("string") for name in FIELDS} | {
        "street_address": street,
        "street": street,
    }
    assert (
        AddressModel.fit(
            spark.range(120_000).withColumns(columns)
        ).emissions.rows.count()
        > 120_000
    )


def test_fallback_to_fixed_rule_is_reported(spark, reviewed, tmp_path, caplog):
    train_pair_model(reviewed.filter("verdict"), str(tmp_path))
    assert "a fixed rule stands in" in caplog.text
    assert (
        json.loads(spark.read.text(str(tmp_path / "quality")).first()[0])["is_learned"]
        is False
    )


def test_single_outlier_is_assigned_its_own_zone(spark):
    row_id = F.col("id")
    lat = F.when(row_id == 777, 70.0).otherwise(40 + row_id % 200 / 1e4)
    lon = -90 + F.floor(row_id / 200) / 1e4
    columns = {
        "master_row": row_id,
        "region": F.lit("A"),
        "point": F.struct(lat.alias("lat"), lon.alias("lon")),
    }
    zones_df = zones.assign_delivery_zones(
        spark.range(30_000).withColumns(columns), zones=2
    )
    assert sorted(count for _, count in zones_df.groupBy("zone").count().collect()) == [
        1,
        29_999,
    ]


def test_zones_recover_from_poor_initial_centers(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(zones, "_SEED_POINTS", 8)
    rng = random.Random(0)
    rows = [
        (
            n,
            n,
            None,
            None,
            None,
            40 + rng.random() ** 3,
            -90 + rng.random(),
            "A" if n > 3 else "B",
        )
        for n in range(60)
    ]
    data = ReferenceData(
        write_tables(data_root / "sf0.001", tmp_path, {"master_locations": rows})
    )
    check_query(
        learned.delivery_zones,
        data,
        collect_rows(learned.delivery_zones(spark, data.folder)),
    )


def test_distinct_estimates_stay_accurate_beyond_sketch_size(spark):
    columns = {
        "zip": F.lit("1"),
        "source_system": F.lit("a"),
        "observed_at": F.timestamp_seconds(F.col("id") * 10),
    }
    locations_df = spark.range(200_000).withColumns(
        {**columns, "match_key": F.col("id").cast("string")}
    )
    estimates, estimates_with_duplicates = (
        estimate_distinct_locations(df).drop("n_rows")
        for df in (locations_df, locations_df.union(locations_df).repartition(3))
    )
    assert estimates.filter("level = 'total'").first().n_locations == pytest.approx(
        200_000, rel=0.03
    )
    assert set(collect_rows(estimates)) == set(collect_rows(estimates_with_duplicates))


def test_sampled_match_rate_approximates_exact_rate_per_source(spark, data_root):
    data = ReferenceData(data_root / "sf0.01")
    pairs_by_source = group_by(data.linked, lambda pair: pair[0].source_system)
    input_dfs = inputs.raw_locations(spark, data.folder)[1], inputs.candidates(
        spark, data.folder
    )
    for source, num_rows, num_sampled, rate in collect_rows(
        estimate_match_rates(*input_dfs, sample_size=600)
    ):
        assert (num_rows, num_sampled) == (
            len(pairs_by_source[source]),
            min(num_rows, 600),
        )
        assert rate == pytest.approx(
            fmean(bool(match) for _, match in pairs_by_source[source]), abs=0.05
        )


def test_candidate_pairs_are_computed_once_when_master_is_too_large_to_broadcast(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    row_counter = spark.sparkContext.accumulator(0)
    incoming_df = checkpoint(
        with_comparison_fields(inputs.incoming(spark, data_dir), "row_id")
    )
    candidates_df = checkpoint(
        with_comparison_fields(
            inputs.candidates(spark, data_dir), "master_row", "customer_id"
        )
    )
    nearby_df = checkpoint(
        learned_matching.match_within_radius(incoming_df, candidates_df)
    )
    instrumented_df = nearby_df.mapInArrow(
        lambda batches: (row_counter.add(len(batch)) or batch for batch in batches),
        nearby_df.schema,
    )
    monkeypatch.setattr(
        learned_matching, "match_within_radius", lambda *_, **__: instrumented_df
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert (
            learned_matching.score_candidate_pairs(
                incoming_df, candidates_df, PairModel(0.0, {})
            ).count()
            > 0
        )
    assert row_counter.value == nearby_df.count() > 0
