"""Run each corpus job as the first query of a new Spark application.

Command-line arguments: repository path, data directory, job names.

For each job, print its name, whether the package was importable on the executors before the job ran,
and whether the job returned any rows.
"""

import sys
from importlib import import_module
from importlib.util import find_spec

if __name__ == "__main__":
    repository, data_dir, *names = sys.argv[1:]
    sys.path.append(repository)
    for name in names:
        settings = {
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        }
        spark = import_module("tablewright").get_session("local[2]", settings)
        is_importable = (
            spark.sparkContext.parallelize(["tablewright"], 1)
            .map(find_spec)
            .map(bool)
            .first()
        )
        module, function = (
            ("corpus_pipeline", "run")
            if name == "pipeline"
            else ("tablewright.llm.jobs", name)
        )
        rows = getattr(import_module(module), function)(spark, data_dir).collect()
        print(name, is_importable, bool(rows))
        spark.stop()
