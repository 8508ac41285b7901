import numpy as np
import pyarrow as pa

from tests.llm.corpora import create_corpus
from tracklore.llm import lm_scoring, toxicity
from tracklore.llm.model_files import load_model, save_model


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    texts = ["calm words here", "other words there"]
    model_path = str(tmp_path / "model")
    toxicity_model = toxicity.fit(
        pa.array(texts),
        np.array([False, True]),
        toxicity.TrainingConfig(phases=1, steps_per_phase=2),
    )
    save_model(spark, toxicity_model, model_path)
    assert load_model(spark, model_path).score(pa.array(texts)) == toxicity_model.score(
        pa.array(texts)
    )

    docs = create_corpus(spark, texts)
    ngram_model = lm_scoring.train_ngram_model(docs, str(tmp_path))
    save_model(spark, ngram_model, model_path)
    before, after = (
        lm_scoring.score_texts(docs, model).collect()
        for model in (ngram_model, load_model(spark, model_path))
    )
    assert sorted(before) == sorted(after)
