"""Error codes for rejected jobs. Bulk jobs report them per upload; single lookups raise them."""

from enum import StrEnum


class ErrorCode(StrEnum):
    """Valid values of an ``error_code`` column."""

    WORKER_ERROR = "WORKER_ERROR"
    UNKNOWN_CATEGORY = "UNKNOWN_CATEGORY"
    FILE_NOT_FOUND = "FILE_NOT_FOUND"
    UNSUPPORTED_FILE = "UNSUPPORTED_FILE"
    UNREADABLE_FILE = "UNREADABLE_FILE"
    MISSING_COLUMNS = "MISSING_COLUMNS"
    WEIGHTS_REQUIRED = "WEIGHTS_REQUIRED"
    WEIGHTS_SUM = "WEIGHTS_SUM"
    NO_SCORABLE_WEIGHTS = "NO_SCORABLE_WEIGHTS"
    ROI_NO_PARENT = "ROI_NO_PARENT"
    RANKED_NOT_FOUND = "RANKED_NOT_FOUND"
    RUN_PARTS_NOT_FOUND = "RUN_PARTS_NOT_FOUND"
    ROI_MERGE_FAILED = "ROI_MERGE_FAILED"


# Client-facing message for each error code.
ERROR_MESSAGES = {
    ErrorCode.WORKER_ERROR: "The job spec isn't a JSON object.",
    ErrorCode.UNKNOWN_CATEGORY: "The business category isn't known.",
    ErrorCode.FILE_NOT_FOUND: "The uploaded file is missing.",
    ErrorCode.UNSUPPORTED_FILE: "The file is neither CSV nor XLSX.",
    ErrorCode.UNREADABLE_FILE: "The file is damaged or has no header.",
    ErrorCode.MISSING_COLUMNS: "The report lacks columns that its category and preset need.",
    ErrorCode.WEIGHTS_REQUIRED: "The job spec gives no weights.",
    ErrorCode.WEIGHTS_SUM: "The weights don't add up to 1.",
    ErrorCode.NO_SCORABLE_WEIGHTS: "No weight is on anything that the report has.",
    ErrorCode.ROI_NO_PARENT: "The job doesn't say which report was mailed from.",
    ErrorCode.RANKED_NOT_FOUND: "The report has no saved ranking.",
    ErrorCode.RUN_PARTS_NOT_FOUND: "Part of the report's saved run is missing.",
    ErrorCode.ROI_MERGE_FAILED: "The campaign file or its report lacks a column that joining them needs.",
}


class JobError(Exception):
    """Raised when a request cannot be served. ``code`` identifies the cause."""

    def __init__(self, code: ErrorCode, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code
