"""Load a user-supplied model from a pickle file and the source files that define its classes.

Loading executes the code in those files, so only load files that you trust.
"""

import importlib.util
import io
import pickle
import posixpath
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tonemill.errors import ModelNotFoundError
from tonemill.operators.python_model import PythonClassifier, TextModel
from tonemill.sources.folders import Folder


@dataclass(frozen=True)
class _ModelLoader:
    """Deserializes the model in the calling process, acting as a temporary import hook for its source files."""

    content: bytes
    sources: Mapping[str, bytes]

    def find_spec(self, name: str, *_):
        return (
            importlib.util.spec_from_loader(name, self)
            if name in self.sources
            else None
        )

    def create_module(self, _) -> None:
        return None

    def exec_module(self, module) -> None:
        exec(
            compile(self.sources[module.__name__], f"{module.__name__}.py", "exec"),
            vars(module),
        )

    def _import_sources(self) -> None:
        for name in self.sources:
            sys.modules.pop(name, None)
        sys.meta_path.insert(0, self)
        try:
            modules = [importlib.import_module(name) for name in self.sources]
        finally:
            sys.meta_path.remove(self)
        # A model pickled by the script that defines its classes resolves them from __main__.
        for module in modules:
            for name, value in vars(module).items():
                if getattr(value, "__module__", None) == module.__name__:
                    vars(sys.modules["__main__"]).setdefault(name, value)

    def __call__(self) -> TextModel:
        self._import_sources()
        deserializer = (
            importlib.import_module("joblib")
            if importlib.util.find_spec("joblib")
            else pickle
        )
        return deserializer.load(io.BytesIO(self.content))


def _read_file_bytes(spark: SparkSession, path: str) -> bytes:
    parent_dir, file_name = posixpath.split(path)
    try:
        return Folder(spark, parent_dir or ".").read_bytes(file_name)
    except Py4JJavaError as error:
        raise ModelNotFoundError(
            f"Cannot read {path}: {error.java_exception.getMessage()}"
        ) from None


def load_model_file(
    spark: SparkSession, path: str, source_paths: Sequence[str] = ()
) -> PythonClassifier:
    """Load a pickle file as a classifier for the scorer. Also reads ``joblib`` files if ``joblib`` is installed.

    The model is loaded once on the driver, so a missing, empty or truncated file, an unresolved class or an
    object without ``predict`` raises before any stream starts. The file contents are then shipped with the job.
    """
    sources = {
        posixpath.basename(source).removesuffix(".py"): _read_file_bytes(spark, source)
        for source in source_paths
    }
    loader = _ModelLoader(_read_file_bytes(spark, path), sources)
    try:
        model = loader()
    except Exception as error:
        raise ModelNotFoundError(
            f"Cannot load {path}: {type(error).__name__}: {error}"
        ) from error
    if not callable(getattr(model, "predict", None)):
        raise ModelNotFoundError(f"The object in {path} has no method predict")
    return PythonClassifier(loader, posixpath.basename(path))
