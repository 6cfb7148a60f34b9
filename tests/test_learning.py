"""Tests for model quality on held-out data."""

from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from streetmill.catalog import discover_queries
from streetmill.learning import harmful_edits, tag_models
from streetmill.learning.contributor_types import cluster_contributors
from streetmill.learning.name_fixes import propose_name_fixes
from streetmill.learning.postcodes import predict_postcodes
from streetmill.learning.training import load_model
from streetmill.plans.contributors_sql import CONTRIBUTOR_PROFILES
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables
from streetmill.sources.versions import latest_version
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    check_each,
    read_table,
    tag_values,
    write_tables,
)


def train_and_test(result):
    rows = result.collect()
    return ([row for row in rows if row.split == split] for split in ("train", "test"))


def test_amenity_model_beats_majority_baseline_and_scores_unlabelled_data(
    spark, sample_dir, tmp_path
):
    result = tag_models.predict_amenity(spark, sample_dir, str(tmp_path))
    names, amenities = (
        tag_values(sample_dir, "nodes_tags", key) for key in ("name", "amenity")
    )
    expected = [
        (id, min(amenities.get(id, set()) - {""}, default=None))
        for id in names
        if any(names[id])
    ]
    assert_same_rows(result.select("id", "actual"), expected)

    train, test = train_and_test(result)
    ((majority_class, _),) = Counter(row.actual for row in train).most_common(1)
    accuracy = mean(row.predicted == row.actual for row in test)
    assert (
        len(test) >= 100
        and accuracy >= mean(row.actual == majority_class for row in test) + 0.25
    )
    assert latest_version(spark, str(tmp_path)).notes["accuracy"] == pytest.approx(
        accuracy
    )

    unlabelled = Tables(spark, sample_dir)["nodes_tags"].filter("tag_key != 'amenity'")
    rescored = tag_models.suggest_amenities(
        TableStore(spark, str(tmp_path)).read("votes"), unlabelled
    )
    assert_same_rows(
        rescored.join(result, "id", "left_semi"), result.select("id", "predicted")
    )


def test_amenity_model_handles_high_cardinality_labels(spark, tmp_path):
    tags = [
        (id, key, f"{key}{id // 5}", "regular")
        for id in range(7_500)
        for key in ("name", "amenity")
    ]
    _, test = train_and_test(
        tag_models.predict_amenity(spark, write_tables(tmp_path, nodes_tags=tags))
    )
    assert len(test) == 1_500 and all(row.predicted == row.actual for row in test)


def test_wheelchair_model_beats_base_rate(spark, large_dir, tmp_path):
    result = tag_models.predict_wheelchair_access(spark, large_dir, str(tmp_path))
    train, test = train_and_test(result)
    base_rate = mean(row.actual for row in train)
    brier_score = mean((row.probability - row.actual) ** 2 for row in test)
    assert len(test) >= 1000 and brier_score < mean(
        (base_rate - row.actual) ** 2 for row in test
    )

    unlabelled = Tables(spark, large_dir)["nodes_tags"].filter(
        "tag_key != 'wheelchair'"
    )
    rescored = tag_models.predict_accessibility(
        load_model(spark, str(tmp_path)), unlabelled
    )
    assert_same_rows(
        rescored.join(result, "id", "left_semi"), result.select("id", "probability")
    )


def test_postcode_model_meets_accuracy_threshold(spark, sample_dir):
    result = predict_postcodes(spark, sample_dir)
    train, test = train_and_test(result)
    assert (
        len(test) >= 100 and mean(row.predicted == row.actual for row in test) >= 0.75
    )
    assert {row.predicted for row in result.collect()} <= {row.actual for row in train}


def test_harmful_edit_model_meets_auc_threshold(spark, large_dir, tmp_path):
    result = harmful_edits.score_harmful_edits(spark, large_dir, str(tmp_path))
    _, test = train_and_test(result)
    harmful, harmless = (
        [row.score for row in test if row.harmful == label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(harmful, harmless)).mean() + 1) / 2
    assert len(harmful) >= 100 and auc >= 0.7
    assert latest_version(spark, str(tmp_path)).notes[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)

    tables = Tables(spark, large_dir)
    unlabelled = tables["node_edits"].withColumn("harmful", lit(None).cast("boolean"))
    rescored = harmful_edits.score_edits(
        load_model(spark, str(tmp_path)), unlabelled, tables["nodes"]
    )
    assert_same_rows(rescored, result.select("edit_id", "score"))
    assert rescored.count() == tables["node_edits"].select("edit_id").distinct().count()


def test_contributor_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    result = cluster_contributors(spark, sample_dir, str(tmp_path))
    counts_sql = f"SELECT uid, node_count, way_count, changeset_count FROM ({CONTRIBUTOR_PROFILES})"
    assert_matches_sql(result.drop("cluster"), counts_sql, sample_dir)

    matrix = np.array(result.collect())
    points = np.log1p(matrix[:, 1:4])
    clusters = matrix[:, 4]
    groups = [points[clusters == cluster] for cluster in range(4)]
    assert (
        sum(len(group) * group.var(axis=0).sum() for group in groups)
        <= 0.4 * len(points) * points.var(axis=0).sum()
    )
    centroids = [
        (cluster, len(group), *group.mean(axis=0).tolist())
        for cluster, group in enumerate(groups)
    ]
    assert_same_rows(TableStore(spark, str(tmp_path)).read("centres"), centroids)


@pytest.mark.parametrize("half", [0, 1])
def test_recovers_held_out_name_fixes(spark, large_dir, half):
    rules = {
        row["old_name"]: row["new_name"] for row in read_table(large_dir, "name_fixes")
    }
    resolved_rules = {old: rules.get(new, new) for old, new in rules.items()}
    held_out_companies = sorted(set(resolved_rules.values()))[half::2]
    held_out = {
        old: new for old, new in resolved_rules.items() if new in held_out_companies
    }

    tables = Tables(spark, large_dir)
    known = tables["name_fixes"].filter(~col("old_name").isin(*held_out))
    proposed = {
        row.old_name: row.new_name
        for row in propose_name_fixes(tables["raw_elements"], known).collect()
    }
    assert mean(proposed.get(old) == new for old, new in held_out.items()) >= 0.8
    assert all(held_out[old] == new for old, new in proposed.items() if old in held_out)
    assert not set(proposed) & (set(rules) - set(held_out)) and not set(proposed) & set(
        proposed.values()
    )


def test_places_that_only_share_a_word_are_not_merged(spark, tmp_path):
    pois = (
        [("Bäckerei Korn", "bakery")] * 5
        + [("Korn", "bakery")] * 6
        + [("Korn Filiale", "bakery")] * 7
    )
    pois += [
        ("BÄCKEREI KORN", "bakery"),
        ("Bäckerei Korn Nord", "bakery"),
        ("Korn Apotheke", "pharmacy"),
    ]
    pois += [
        ("Zur Linde", "pub"),
        ("Linde", "bank"),
        ("Bäckerei Linde", "bakery"),
        ("Haus Linde", "school"),
    ] * 4
    elements = [
        {
            "element_pos": i,
            "kind": "node",
            "id": str(i),
            "tags": [("name", name), ("shop", category)],
        }
        for i, (name, category) in enumerate(pois)
    ]
    fixes = [("Mehl", "Bäckerei Mehl"), ("Mehl Filiale", "Mehl")]
    tables = Tables(
        spark, write_tables(tmp_path, raw_elements=elements, name_fixes=fixes)
    )
    proposals = propose_name_fixes(tables["raw_elements"], tables["name_fixes"])
    variants = {"Korn": "short_form", "BÄCKEREI KORN": "spelling"}
    variants |= {"Korn Filiale": "branch", "Bäckerei Korn Nord": "branch"}
    expected = [(old, "Bäckerei Korn", variant) for old, variant in variants.items()]
    assert_same_rows(proposals.select("old_name", "new_name", "variant"), expected)


def test_edge_case_rows_get_valid_predictions(spark, odd_dir):
    predicates = {
        "predict_amenity": "predicted IS NOT NULL",
        "predict_postcodes": "predicted RLIKE '^[0-9]{5}$'",
        "predict_wheelchair_access": "probability BETWEEN 0 AND 1",
        "score_harmful_edits": "score BETWEEN 0 AND 1",
        "cluster_contributors": "cluster BETWEEN 0 AND 3",
    }

    def check(name):
        assert_same_rows(
            discover_queries()[name](spark, odd_dir)
            .selectExpr(predicates[name])
            .distinct(),
            [(True,)],
        )

    check_each(check, predicates)


@pytest.mark.parametrize("answer", [True, False])
def test_models_fit_on_single_training_row(spark, tmp_path, answer):
    labels = [("amenity", "cafe"), ("wheelchair", "yes" if answer else "no")]
    tags = [
        (id, *tag, "regular")
        for id in (1, 5)
        for tag in [("name", f"Nr {id}"), *labels]
    ]
    data_dir = write_tables(
        tmp_path,
        nodes=[(id, 1.0, float(id), None, 7) for id in (1, 5)],
        ways=[],
        nodes_tags=[*tags, (1, "postcode", "00007", "addr")],
        node_edits=[
            dict(edit_id=id, edit_op="create", id=id, changeset=id, harmful=answer)
            for id in (1, 5)
        ],
    )
    expected_predictions = {
        "predict_amenity": "cafe",
        "predict_postcodes": "00007",
        "predict_wheelchair_access": float(answer),
        "score_harmful_edits": float(answer),
        "cluster_contributors": 0,
    }

    def check(name):
        assert {
            row[-1] for row in discover_queries()[name](spark, data_dir).collect()
        } == {expected_predictions[name]}

    check_each(check, expected_predictions)
