"""Multi-stage plans: bars -> combined -> preprocessed -> feature and label table,
and the causal training rows cut from it."""
