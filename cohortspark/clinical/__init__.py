"""Hospital-specific transformations: diagnosis codes, vitals, cohorts, outcome labels and OMOP."""
