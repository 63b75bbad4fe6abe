"""Study definition: concept sets, phenotype labels and QC thresholds.

A study is plain data.  Every operator takes it as an argument, so a team can
run the same jobs for another disease definition without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Roles a concept set can play in a study.
PHENOTYPE = "phenotype"
SEVERE_CONDITION = "severe_condition"
SEVERE_PROCEDURE = "severe_procedure"
SEVERE_OBSERVATION = "severe_observation"
SEVERE_VISIT = "severe_visit"

# Which event domain each role is matched against.
ROLE_DOMAIN = {
    PHENOTYPE: "condition",
    SEVERE_CONDITION: "condition",
    SEVERE_PROCEDURE: "procedure",
    SEVERE_OBSERVATION: "observation",
    SEVERE_VISIT: "visit",
}

# Severe-event source names, in the order the sources are reported.
SEVERE_SOURCES = ("condition", "procedure", "observation", "visit")


@dataclass(frozen=True)
class ConceptSet:
    """Seed concepts of one role.

    ``labels`` maps seed IDs to a phenotype name (phenotype role only).
    ``include_descendants`` expands every seed through the concept hierarchy.
    """

    role: str
    ids: tuple[int, ...]
    include_descendants: bool
    labels: tuple[str | None, ...] = ()

    def seed_rows(self) -> list[tuple[str, int, str | None, bool]]:
        labels = self.labels or (None,) * len(self.ids)
        return [(self.role, int(i), lab, self.include_descendants) for i, lab in zip(self.ids, labels)]


@dataclass(frozen=True)
class QCThresholds:
    """Variant QC limits; a value equal to a limit passes."""

    max_missing_rate: float = 0.02
    min_maf: float = 0.01
    min_hwe_p: float = 1e-30


@dataclass(frozen=True)
class Study:
    phenotypes: ConceptSet
    severe_conditions: ConceptSet
    severe_procedures: ConceptSet
    severe_observations: ConceptSet
    severe_visits: ConceptSet
    days_threshold: int = 7
    qc: QCThresholds = field(default_factory=QCThresholds)

    @property
    def concept_sets(self) -> tuple[ConceptSet, ...]:
        return (
            self.phenotypes,
            self.severe_conditions,
            self.severe_procedures,
            self.severe_observations,
            self.severe_visits,
        )

    @property
    def phenotype_labels(self) -> tuple[str, ...]:
        """Phenotype names in configured order, without repeats."""
        seen: list[str] = []
        for lab in self.phenotypes.labels:
            if lab not in seen:
                seen.append(lab)
        return tuple(seen)

    def seed_rows(self) -> list[tuple[str, int, str | None, bool]]:
        rows = []
        for cs in self.concept_sets:
            rows.extend(cs.seed_rows())
        return rows


# The default critical-illness study.
# Phenotype seeds and their column names: influenza, group A streptococcal
# infection, pancreatitis and pneumonia.
DEFAULT_PHENOTYPES = ConceptSet(
    PHENOTYPE,
    (4266367, 4120302, 4192640, 255848),
    True,
    ("INFLUENZA", "GROUP_A_STREPTOCOCCAL_INFECTION", "PANCREATITIS", "PNEUMONIA"),
)
# Severe procedures: assisted breathing, intubation of respiratory tract,
# insertion of endotracheal tube, artificial respiration, exteriorization of
# trachea, extracorporeal membrane oxygenation, life support procedure,
# intra-aortic balloon counterpulsation, ventricular assist device,
# continuous renal replacement therapy.
DEFAULT_SEVERE_PROCEDURES = ConceptSet(
    SEVERE_PROCEDURE,
    (4145647, 40487536, 4013354, 4230167, 44783799, 4052536, 4302920, 4060257, 4337306, 37018292),
    True,
)
# Severe conditions: sepsis, septic shock, shock, acute respiratory failure,
# cardiogenic shock.
DEFAULT_SEVERE_CONDITIONS = ConceptSet(SEVERE_CONDITION, (132797, 196236, 201965, 319049, 198571), True)
# Intensive-care observations (intensive care unit; care of intensive care
# unit patient) and the intensive-care visit; these are matched exactly.
DEFAULT_SEVERE_OBSERVATIONS = ConceptSet(SEVERE_OBSERVATION, (4148981, 4046295), False)
DEFAULT_SEVERE_VISITS = ConceptSet(SEVERE_VISIT, (32037,), False)

DEFAULT_STUDY = Study(
    phenotypes=DEFAULT_PHENOTYPES,
    severe_conditions=DEFAULT_SEVERE_CONDITIONS,
    severe_procedures=DEFAULT_SEVERE_PROCEDURES,
    severe_observations=DEFAULT_SEVERE_OBSERVATIONS,
    severe_visits=DEFAULT_SEVERE_VISITS,
)
