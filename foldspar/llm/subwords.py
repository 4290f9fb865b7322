"""A text classifier using averaged embeddings of hashed subwords (Joulin et al., 2017), with calibrated confidence."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 16
_BATCH_CHUNKS = 32

# Training and calibration use chunks of 8 to 1024 characters, so that predictions and confidence scores are
# also reliable for short texts.
_CHUNK_CHARS_RANGE = (8, 1024)


def hash_subwords(text: str, bits: int) -> np.ndarray:
    """Return the hash buckets of each word's character 1- to 4-grams, lowercased and with word boundary markers.

    Any non-letter character separates words, so text without letters has no subwords.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "U1")
    is_letter = np.strings.isalpha(chars)
    codes = np.where(is_letter, chars.view(np.uint32), np.uint32(ord(" ")))
    hashes = codes * _HASH_MULTIPLIER
    ngram_hashes = [hashes[is_letter]]
    within_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ hashes >> np.uint32(15))[:-1] + codes[offset:]
        ) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[within_word])
        within_word = within_word[:-1] & is_letter[offset:-1]
    return (np.concatenate(ngram_hashes) >> np.uint32(32 - bits)).astype(np.intp)


def _cut(text: str, lengths: Iterator[int]) -> Iterator[str]:
    """Split the entire text into chunks of roughly the given lengths, breaking at a nearby space where possible."""
    start = 0
    while start < len(text):
        length = next(lengths)
        end = max(text.find(" ", start + length, start + 2 * length), start + length)
        yield text[start:end]
        start = end


def _build_training_examples(
    texts: Sequence[tuple[str, int]], bits: int, rng: np.random.Generator
) -> tuple[list, np.ndarray]:
    """Split (text, label) pairs into chunks and return the subword buckets and label of each chunk."""
    lengths = itertools.cycle(
        rng.permutation(np.geomspace(*_CHUNK_CHARS_RANGE, 97)).astype(int).tolist()
    )
    examples = [
        (hash_subwords(chunk, bits).astype(np.int32), label)
        for text, label in texts
        for chunk in _cut(text, lengths)
    ]
    examples = [example for example in examples if len(example[0])]
    return [buckets for buckets, _ in examples], np.array(
        [label for _, label in examples], np.intp
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and SGD hyperparameters. The learning rate decays linearly to 0."""

    bits: int = 17
    dimensions: int = 16
    epochs: int = 2
    least_steps: int = 600
    rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Linear classifier whose logits are a text's mean subword embedding multiplied by ``weights``.

    Logits are calibrated by the factor ``sharpness * n / (n + half_length)`` for n subwords, since fewer subwords
    give weaker evidence. A prediction is accepted if its probability is at least ``min_score``.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5

    @property
    def bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    @classmethod
    def train(
        cls, texts: Sequence[tuple[str, int]], n_classes: int, config: TrainingConfig
    ) -> "SubwordClassifier":
        """Train with mini-batch SGD. Embeddings start at zero, so unseen subwords favour no class."""
        rng = np.random.default_rng(config.seed)
        examples, labels = _build_training_examples(texts, config.bits, rng)
        embeddings = np.zeros((1 << config.bits, config.dimensions), np.float32)
        weights = rng.normal(size=(config.dimensions, n_classes)).astype(np.float32)
        steps = (
            max(config.least_steps, config.epochs * len(examples) // _BATCH_CHUNKS)
            if examples
            else 0
        )
        batches = np.resize(rng.permutation(len(examples)), (steps, _BATCH_CHUNKS))
        for step, batch in enumerate(batches):
            sizes = np.array([len(examples[i]) for i in batch])
            buckets, inverse = np.unique(
                np.concatenate([examples[i] for i in batch]), return_inverse=True
            )
            flat_indices = (
                np.repeat(np.arange(len(batch)) * len(buckets), sizes) + inverse
            )
            counts = np.bincount(
                flat_indices, minlength=len(batch) * len(buckets)
            ).reshape(len(batch), -1)
            frequencies = (counts / sizes[:, None]).astype(np.float32)
            means = frequencies @ embeddings[buckets]
            errors = _softmax(means @ weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            errors *= config.rate * (1 - step / steps)
            embeddings[buckets] -= frequencies.T @ (errors @ weights.T)
            weights -= means.T @ errors / len(batch)
        return cls(embeddings, weights)

    def calibrated(
        self, texts: Sequence[tuple[str, int]], precision: float
    ) -> "SubwordClassifier":
        """Calibrate by maximum likelihood on held-out texts and choose ``min_score`` for the target ``precision``."""
        examples, labels = _build_training_examples(
            texts, self.bits, np.random.default_rng(0)
        )
        if not examples:
            return self
        logits = (
            np.array(
                [self.embeddings[example].mean(axis=0) for example in examples], float
            )
            @ self.weights
        )
        sizes = np.array([[len(example)] for example in examples])
        # As in Platt scaling, smooth the labels with one pseudo-count to avoid overconfidence on an error-free sample.
        targets = (
            len(examples) * np.eye(logits.shape[1])[labels] + 1 / logits.shape[1]
        ) / (len(examples) + 1)

        def loss(model: SubwordClassifier) -> float:
            return -np.sum(
                targets * np.log(model._probabilities(logits, sizes) + 1e-300)
            )

        grid = itertools.product(
            np.geomspace(0.1, 20, 24).tolist(),
            [0.0, *np.geomspace(4, 1024, 9).tolist()],
        )
        best_model = min(
            (replace(self, sharpness=a, half_length=b) for a, b in grid), key=loss
        )
        probabilities = best_model._probabilities(logits, sizes)
        order = np.argsort(-probabilities.max(axis=1), kind="stable")
        cumulative_correct = np.cumsum(
            probabilities.argmax(axis=1)[order] == labels[order]
        )
        cutoffs = order[cumulative_correct >= precision * np.arange(1, len(order) + 1)]
        return replace(
            best_model,
            min_score=(
                max(float(probabilities[cutoffs[-1]].max()), 0.5)
                if len(cutoffs)
                else 1.0
            ),
        )

    def predict(self, text: str) -> np.ndarray | None:
        """Return class probabilities for the entire text, or None if it contains no letters."""
        total, count = np.zeros(len(self.weights)), 0
        for chunk in _cut(text, itertools.repeat(_CHARS_PER_BATCH)):
            buckets = hash_subwords(chunk, self.bits)
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return (
            self._probabilities(total / count @ self.weights, count) if count else None
        )

    def _probabilities(self, logits: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return _softmax(logits * self.sharpness * sizes / (sizes + self.half_length))
