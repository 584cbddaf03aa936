"""Test that a saved model reproduces the fitted model's predictions without requiring labels."""

import pytest

from tests.builders import write_tables
from txnrisk.llm import jobs
from txnrisk.llm.html_extraction import ContentModel, fit_content_model
from txnrisk.llm.language_id import LanguageModel
from txnrisk.llm.saved_models import load_model, load_or_fit, save_model


@pytest.mark.parametrize("job", [jobs.languages, jobs.quality_scores])
def test_saved_classifier_does_not_require_labels(spark, tiny_data_dir, tmp_path, job):
    docs = jobs.read_table(spark, tiny_data_dir, "documents").select("doc_id", "text")
    unlabelled_dir = write_tables(tmp_path, documents=docs)
    model_dir = str(tmp_path / "model")
    expected = sorted(job(spark, tiny_data_dir, model_dir).collect())
    assert sorted(job(spark, unlabelled_dir, model_dir).collect()) == expected


def test_extraction_job_saves_fitted_weights(spark, tiny_data_dir, tmp_path):
    jobs.main_texts(spark, tiny_data_dir, str(tmp_path))
    fitted_model = fit_content_model(jobs.read_table(spark, tiny_data_dir, "pages"))
    assert (
        fitted_model.inside_shares
        and load_model(spark, ContentModel, str(tmp_path)) == fitted_model
    )


def test_load_model_returns_latest_and_rejects_wrong_type(spark, tmp_path):
    for model in (ContentModel({("word", "p", True): 0.25}), ContentModel()):
        save_model(spark, model, str(tmp_path))
    assert load_model(spark, ContentModel, str(tmp_path)) == ContentModel()
    with pytest.raises(ValueError, match="holds a ContentModel"):
        load_model(spark, LanguageModel, str(tmp_path))


def test_nothing_is_saved_when_fit_returns_none(spark, tmp_path):
    assert load_or_fit(spark, LanguageModel, str(tmp_path), lambda: None) is None
    with pytest.raises(FileNotFoundError):
        load_model(spark, LanguageModel, str(tmp_path))
