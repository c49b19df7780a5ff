"""Profile and classify wide numeric tables whose distribution shifts between training and scoring."""
