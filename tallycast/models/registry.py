"""Save and load global models by name, serialised as JSON."""

import re
from collections.abc import Iterable
from dataclasses import fields

from pyspark.sql import SparkSession
from tallycast.sources.files import read_document, write_document

FAMILIES: dict[str,] = {}


def model_folder(folder: str, name: str) -> str:
    """Validate the model name and return the directory for the model's tables, if it has any."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"a model name is made of letters, digits, '.', '_' and '-', unlike {name!r}"
        )
    return f"{folder}/{name}"
