"""Schema-agnostic model fitting: linear models, Spark ML regressors and clustering."""
