"""Language identification: fit a subword classifier on a bounded sample, and apply it to each document's full text."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldspar.llm.rows import map_values
from foldspar.llm.subwords import SubwordClassifier, TrainingConfig
from foldspar.llm.text import column, text_or_empty
from foldspar.operators.joins import lookup, unique_column_name
from foldspar.operators.materialize import collect_bounded, create_small_dataframe
from foldspar.sources.workspace import Workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
PASSAGE_CHARS = 20_000

_CALIBRATE_EVERY = 5
_OVERSAMPLING = 2
_MIN_CANDIDATES = 30


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier and its sorted language labels."""

    languages: tuple[str, ...]
    classifier: SubwordClassifier

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_chars: int = 4_000_000,
        precision: float = 0.995,
        training_config: TrainingConfig = TrainingConfig(),
        text: str = "text",
        label: str = "lang",
        passage_chars: int = PASSAGE_CHARS,
    ) -> "LanguageIdentifier":
        """Fit on a sample of ``sample_chars`` characters in total, plus at most ``passage_chars`` per language.

        The budget is split evenly across languages, and texts are sampled by content hash. One text in five is held
        out to calibrate the score and to find the score threshold at which predictions reach the target
        ``precision``. Rows with no label or no letters are ignored, and duplicates count once. Texts longer than
        ``passage_chars`` are split into passages, which are sampled independently.
        """
        if min(sample_chars, passage_chars) < 1:
            raise ValueError("sample_chars and passage_chars must be positive")
        body = text_or_empty(text)
        chunks = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{passage_chars}}}"), 0)
        passages = F.when(F.octet_length(body) > passage_chars, chunks).otherwise(
            F.array(body)
        )
        examples = labelled.select(
            column(label).cast("string").alias("lang"),
            F.explode_outer(passages).alias("text"),
        )
        sample = _sample(
            examples.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")),
            sample_chars,
        )
        languages = tuple(sorted({language for language, _, _ in sample}))
        train, holdout = [], []
        for language, rank, body in sample:
            (train if rank % _CALIBRATE_EVERY else holdout).append(
                (body, languages.index(language))
            )
        return cls(
            languages,
            SubwordClassifier.train(train, len(languages), training_config).calibrated(
                holdout, precision
            ),
        )

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the most likely language as ``lang_pred``, its probability as ``score``, and an ``accepted`` flag.

        Only the text column is read. If it is null or has no letters, or if the model has no languages, the result
        is ``und`` with a score of 0, not accepted. Ties go to the first language in sorted order.
        """
        # Safe to broadcast: the model size depends on the training config, not on the corpus size.
        languages, broadcast_model = (
            self.languages,
            docs.sparkSession.sparkContext.broadcast(vars(self.classifier)),
        )

        def predict_language(body: str) -> tuple:
            classifier = SubwordClassifier(**broadcast_model.value)
            probabilities = classifier.predict(body) if languages else None
            if probabilities is None:
                return UNDETERMINED, 0.0, False
            score = float(probabilities.max())
            return (
                languages[probabilities.argmax()],
                score,
                score >= classifier.min_score,
            )

        temp_col = unique_column_name(docs, "_language")
        prediction = map_values(
            predict_language,
            "struct<lang_pred: string, score: double, accepted: boolean>",
        )(text_or_empty(text))
        fields = {
            name: F.col(temp_col)[name] for name in ("lang_pred", "score", "accepted")
        }
        return docs.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)

    def save(self, workspace: Workspace, name: str = "language_model") -> None:
        """Save the embeddings as a table, and the remaining model parameters alongside it as JSON."""
        params = vars(self.classifier) | {"weights": self.classifier.weights.tolist()}
        rows = list(enumerate(params.pop("embeddings").tolist()))
        with workspace.new_version(name) as version:
            version.write_table(
                create_small_dataframe(
                    workspace.spark, rows, "bucket int, embedding array<float>"
                )
            )
            version.facts.update(languages=self.languages, classifier=params)

    @classmethod
    def load(
        cls, workspace: Workspace, name: str = "language_model"
    ) -> "LanguageIdentifier":
        version = workspace.require(name)
        embeddings = np.stack(
            version.read_table().toArrow().sort_by("bucket")["embedding"].to_numpy()
        )
        params = version.facts["classifier"]
        arrays = {
            "embeddings": embeddings,
            "weights": np.array(params["weights"], np.float32),
        }
        return cls(
            tuple(version.facts["languages"]), SubwordClassifier(**params | arrays)
        )


def _sample(labelled: DataFrame, sample_chars: int) -> list[tuple[str, int, str]]:
    """Collect (language, rank, text) rows in hash order until each language's character budget is reached."""
    hashed = labelled.withColumns(
        {"draw": F.abs(F.xxhash64("text") / 2.0**63), "chars": F.length("text")}
    )
    by_language = hashed.select("lang", "draw", "chars").distinct().groupBy("lang")
    totals = collect_bounded(
        by_language.agg(F.sum("chars"), F.count("*")), "languages", MAX_LANGUAGES
    )
    budget = sample_chars / max(len(totals), 1)

    # Prefilter to the texts that can rank within the budget, so the window partitions are bounded too.
    bounds = [
        (language, max(_OVERSAMPLING * budget / chars, _MIN_CANDIDATES / n))
        for language, chars, n in totals
    ]
    with_bounds = lookup(
        hashed,
        create_small_dataframe(
            labelled.sparkSession, bounds, "lang string, bound double"
        ),
        ["lang"],
    )
    window = Window.partitionBy("lang").orderBy("draw")
    candidates = with_bounds.filter("draw <= bound").dropDuplicates(["lang", "draw"])
    ranked = candidates.withColumns(
        {"rank": F.row_number().over(window), "upto": F.sum("chars").over(window)}
    )
    return sorted(
        ranked.filter(F.col("upto") - F.col("chars") < budget)
        .select("lang", "rank", "text")
        .collect()
    )
