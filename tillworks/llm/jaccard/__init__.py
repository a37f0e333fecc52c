"""An exact Jaccard self-join on word n-grams, computed as a blocked product of the sparse incidence matrix."""
