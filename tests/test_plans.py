"""Physical plans: filters reach the scan, columns are pruned, no Python outside fetching."""

from __future__ import annotations

import pytest

from tidings.plans import archive, corpus, evaluation, features, feeds, messages, model


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_filter_reaches_scan(spark, folder):
    plan = plan_text(corpus.top_words(spark, folder))
    assert "PushedFilters: [In(label, [negative,positive])" in plan
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_text(evaluation.accuracy(spark, folder))
    assert "ReadSchema: struct<label:double,prediction:double>" in plan
    plan = plan_text(archive.headline_first_seen(spark, folder))
    assert "ReadSchema: struct<timestamp:timestamp,news:string>" in plan


@pytest.mark.parametrize("job", [corpus.profile_corpus, features.hashing_tf, features.tf_idf,
                                 evaluation.class_probability_roc_auc, archive.daily_headline_volume,
                                 feeds.feed_health, messages.quarantine_bad_messages, model.score_archive])
def test_no_python_evaluation(spark, folder, job):
    plan = plan_text(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [feeds.filter_ok_responses, feeds.response_titles, feeds.feed_health,
                                 messages.decode_articles, messages.quarantine_bad_messages])
def test_json_is_parsed_once(spark, folder, job):
    assert plan_text(job(spark, folder)).split("== Initial Plan ==")[0].lower().count("parsejson") == 1


def test_profile_reads_the_corpus_for_its_words_only_once_more(spark, folder):
    assert plan_text(corpus.profile_corpus(spark, folder)).count("FileScan parquet") == 1
