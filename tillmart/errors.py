"""Exceptions raised by tillmart jobs."""


class TillmartError(Exception):
    """Base class for all tillmart exceptions."""


class NoInputFilesError(TillmartError):
    """The landing zone contains no CSV files."""


class NoAcceptedFilesError(TillmartError):
    """No landed file passed the suffix and header checks."""


class FilesInFlightError(TillmartError):
    """A previous run left files in flight, and the load is configured to fail in that case."""


class RunNotPublishedError(TillmartError):
    """A run cannot be finalized until both of its marts are published."""


class RunSupersededError(TillmartError):
    """This run's files are missing or claimed by a later run, so it must not be committed."""


class DuplicateKeyError(TillmartError):
    """A dimension has duplicate keys, so joining it would fan out sales rows."""


class MartExistsError(TillmartError):
    """The mart has already been published and the save mode is ``error``."""


class MissingCheckpointDirError(TillmartError):
    """A cluster session names no shared folder in ``spark.checkpoint.dir``."""


class MissingLineageError(TillmartError):
    """A file's sales cannot be retracted because the snapshot has no source file lineage."""


class NotConvergedError(TillmartError):
    """Model fitting reached the iteration limit without converging."""


class DatabaseLoadError(TillmartError):
    """The rows loaded into the database do not match the source rows."""
