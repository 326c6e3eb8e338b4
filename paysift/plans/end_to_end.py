"""Five-stage pipeline from raw CSV exports to scored requests. Stages exchange data via files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.models.bundle import Bundle, load_bundle
from paysift.models.training import CANDIDATES
from paysift.plans.ingest import load_exports, payments_table
from paysift.plans.prepare import prepare_features
from paysift.plans.score import RESPONSE_FIELDS, responses_table, score_requests
from paysift.plans.train import Candidates, model_folder, train_and_select
from paysift.plans.tune import tune_threshold
from paysift.runtime import fingerprint
from paysift.sources import files
from paysift.sources.splits import read_split

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workflow:
    """Pipeline stages sharing an output directory. Each can run separately after its predecessor."""

    spark: SparkSession
    output: str
    candidates: Candidates = CANDIDATES
    recall: float = 1.0

    @property
    def prepared(self) -> str:
        """The directory containing the splits and their scaler."""
        return f"{self.output}/prepared"

    def bundle(self) -> Bundle:
        """Load the currently saved bundle of the model selected by training."""
        return load_bundle(self.spark, model_folder(self.output))

    def load(self, lines: DataFrame) -> None:
        """Load CSV lines into the payments table, quarantining invalid lines."""
        load_exports(lines, self.output)

    def prepare(self) -> None:
        """Split and scale the payments table, and balance the training set."""
        payments = payments_table(self.spark, self.output).accepted()
        prepare_features(payments, self.prepared, self.recall)

    def train(self) -> None:
        """Train and compare the candidates on the splits, and save the best model's bundle."""
        train_and_select(self.spark, self.prepared, self.output, self.candidates)

    def tune(self) -> None:
        """Tune the saved bundle's decision threshold on the test set."""
        test_df = read_split(self.spark, self.prepared, "test")
        tune_threshold(test_df, model_folder(self.output), already_scaled=True)

    def score(self, requests: DataFrame) -> None:
        """Score requests into the responses table, quarantining invalid requests."""
        score_requests(requests, self.bundle(), self.output)

    def run(
        self, lines: DataFrame, requests: DataFrame, resume: bool = True
    ) -> DataFrame:
        """Run all stages and return the responses with the name of the model that produced them.

        Completed stages are recorded in ``progress.json``. If ``resume`` is true and the input
        lines and settings are unchanged, an interrupted run resumes after its last completed stage.
        After a complete run, the next one starts from the first stage.
        """
        stages = {
            "load": lambda: self.load(lines),
            "prepare": self.prepare,
            "train": self.train,
            "tune": self.tune,
            "score": lambda: self.score(requests),
        }
        spark = self.spark
        progress_path = f"{self.output}/progress.json"
        inputs = {
            "lines": fingerprint(lines),
            "settings": repr((self.candidates, self.recall)),
        }
        last_run = (
            files.read_json(spark, progress_path)
            if files.exists(spark, progress_path)
            else {}
        )
        inputs_match = "inputs" in last_run and last_run["inputs"] == inputs
        start_index = (
            len(last_run["finished"]) % len(stages) if resume and inputs_match else 0
        )
        finished = list(stages)[:start_index]
        files.write_json(spark, progress_path, {"inputs": inputs, "finished": finished})
        for name in list(stages)[start_index:]:
            logger.info("stage %s under %s", name, self.output)
            stages[name]()
            finished.append(name)
            files.write_json(
                spark, progress_path, {"inputs": inputs, "finished": finished}
            )

        model_name = F.lit(self.bundle().meta["model_name"]).alias("model_name")
        responses = responses_table(spark, self.output).accepted()
        return responses.select("request_id", model_name, *RESPONSE_FIELDS)
