"""Writers for centres, labelled points and result tables."""
