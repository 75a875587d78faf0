"""Batch calls of a text-completion service over a column of prompts.

The service is a caller-supplied Python function ``prompt -> text``. Rows go
to it in Arrow batches through ``mapInPandas``, on the executors; a failed
call is recorded in ``error`` instead of failing the task.

Spark may run a task again, after its calls were made. With a folder for
``CallRecords`` each call leaves a record before it is made and its outcome after
it. A task that runs again takes the outcomes from there, so no call is repeated.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

Outcome = tuple[str | None, str | None]  # response and error
UNKNOWN = "an earlier attempt was stopped during this call; it isn't repeated"


class CallRecords:
    """Records of calls in ``folder``, which all executors must reach.

    ``file_system`` opens the store that holds the folder and gives the folder's path in
    it. By default the address of the folder tells both. A copy of a task that runs at
    the same time (speculative execution) may still repeat a call.
    """

    def __init__(self, folder: str,
                 file_system: Callable[[str], tuple[fs.FileSystem, str]] | None = None):
        self.folder, self.file_system = folder, file_system

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self.file_system:
            return self.file_system(self.folder)
        if self.folder.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.folder.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))

    def once(self, key: str, call: Callable[[], Outcome]) -> Outcome:
        """The outcome of the call named ``key``, which is made unless it has a record."""
        store, folder = self._open()
        name = f"{folder}/{hashlib.sha256(key.encode()).hexdigest()}"
        begun, ended = (store.get_file_info(f"{name}.{state}").type == fs.FileType.File
                        for state in ("begun", "ended"))
        if ended:
            with store.open_input_stream(f"{name}.ended") as file:
                return tuple(json.loads(file.read()))
        if begun:
            return None, UNKNOWN
        store.create_dir(folder)
        with store.open_output_stream(f"{name}.begun"):
            pass
        outcome = call()
        with store.open_output_stream(f"{name}.part") as file:
            file.write(json.dumps(outcome).encode())
        store.move(f"{name}.part", f"{name}.ended")
        return outcome


def complete(df: DataFrame, prompt_col: str, service: Callable[[str], str] | None = None,
             skip_col: str | None = None, records: CallRecords | None = None,
             key_col: str | None = None) -> DataFrame:
    """Add ``response`` and ``error`` to each row of ``df``.

    Rows with a null prompt, or with a true ``skip_col``, are not sent; both
    columns are then null. With ``records`` no call is made twice: calls are told apart by
    ``key_col``, or else by their prompts, so that equal prompts are sent once.
    """
    ask = service
    if ask is None:
        def ask(prompt: str) -> str:
            """Without a service every call fails, as when no model is reachable."""
            raise RuntimeError("no completion service is configured")
    schema = StructType(df.schema.fields + [StructField("response", StringType()),
                                            StructField("error", StringType())])

    def call(prompt: str) -> Outcome:
        try:
            return ask(prompt), None
        except Exception as exc:  # the outcome of a failed call is data here
            return None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            skips = batch[skip_col] if skip_col else [False] * len(batch)
            outcomes = []
            for prompt, key, skip in zip(batch[prompt_col], batch[key_col or prompt_col], skips):
                if prompt is None or (isinstance(prompt, float) and pd.isna(prompt)) or skip:
                    outcomes.append((None, None))
                elif records:
                    outcomes.append(records.once(key, lambda: call(prompt)))
                else:
                    outcomes.append(call(prompt))
            yield batch.assign(response=[o[0] for o in outcomes], error=[o[1] for o in outcomes])

    return df.mapInPandas(run, schema)
