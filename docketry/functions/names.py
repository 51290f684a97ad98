"""File name helpers. Names are always compared exactly, without trimming, case folding or normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The image formats that the OCR accepts.
SUPPORTED_EXTENSIONS = ("png", "jpg", "jpeg")

UUID_LENGTH = 36


def stem(name: Column | str) -> Column:
    """Return the text before the first dot, or the whole name if none. A stored file's stem is its document ID."""
    return F.substring_index(name, ".", 1)


def extension(name: Column | str) -> Column:
    """Return the text after the first dot, or the whole name if none: ``a.b.jpg`` has the extension ``b.jpg``."""
    return F.substr(name, F.instr(name, ".") + 1)


def is_supported(name: Column | str) -> Column:
    return extension(name).isin(*SUPPORTED_EXTENSIONS)


def mime_type(name: Column | str) -> Column:
    return F.when(extension(name) == "png", "image/png").otherwise("image/jpeg")


def deterministic_uuid(name: Column | str, attempt: int) -> Column:
    """Derive a UUID from a hash of ``attempt`` and ``name``. Unlike a random UUID, it is stable across task retries."""
    digest = F.sha2(F.concat(F.lit(f"{attempt}:"), name), 256)
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
