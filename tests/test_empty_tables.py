"""Test empty-input handling in jobs that fit models, run iterative algorithms or write output."""

import pytest

from citeloom.plans import (
    catalog,
    clusters,
    exploration,
    flight_models,
    graphs,
    search,
    streams,
    text,
    workflow,
)
from tests import awkward_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize(
    "query",
    [
        exploration.citation_histogram,
        catalog.catalog_venue_match,
        graphs.influential_papers,
        streams.warehouse_stream_upsert,
        text.train_word_vectors,
        clusters.cluster_sweep,
        search.top_similar_articles,
        search.approx_related_articles,
        workflow.dump_to_search_workflow,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_training_on_empty_flights_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows to train on"):
        flight_models.predict_decision_tree(spark, empty_dir)
