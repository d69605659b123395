"""Manual corrections: reassignments, absences and credit overrides."""
