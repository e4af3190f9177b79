"""Study settings: the code lists, age bands and flag names the derivations use."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudySettings:
    # Numeric codes of the planned and actual treatment arms (TRT01PN, TRT01AN).
    arm_codes: dict = field(
        default_factory=lambda: {
            "Xanomeline High Dose": 1,
            "Xanomeline Low Dose": 2,
            "Placebo": 3,
            "Screen Failure": 99,
        }
    )
    # Age band edges and labels for AGEGRP1; 'right' closes bins on the right.
    age_edges: tuple = (0.0, 65.0, 75.0, float("inf"))
    age_labels: tuple = ("<65", "65-74", "75+")
    age_closed: str = "right"
    # Disposition records that decide the end-of-study status.
    disposition_category: str = "DISPOSITION EVENT"
    # End-of-study status per DSDECOD; any other decode is a discontinuation.
    disposition_status: dict = field(
        default_factory=lambda: {
            "COMPLETED": "COMPLETED",
            "SCREEN FAILURE": "NOT STARTED",
            "ONGOING": "ONGOING",
        }
    )
    discontinued: str = "DISCONTINUED"
    ongoing: str = "ONGOING"
    completed: str = "COMPLETED"
    # Subject-level qualifiers renamed to population flags, filled with 'N'.
    flag_names: dict = field(
        default_factory=lambda: {
            "SAFETY": "SAFFL",
            "ITT": "ITTFL",
            "EFFICACY": "EFFFL",
            "COMPLT8": "COMPFL8",
            "COMPLT16": "COMPFL16",
            "COMPLT24": "COMPFL24",
        }
    )
    flag_fill: str = "N"
    # The qualifier that marks week-24 completers, read before the renames.
    completer_qualifier: str = "COMPLT24"
    # True counts a subject as discontinued only with a recorded reason.
    require_reason: bool = False
