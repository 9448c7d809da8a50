"""Default dimensions and hyperparameters for the recommender jobs."""

# Raw vector dimension: 13 cepstral means, the spectral centroid and the zero-crossing rate.
RAW_FEATURE_DIM = 15

# Number of principal components retained, which is also the catalog vector dimension.
CATALOG_FEATURE_DIM = 10

# Tracks per batch for jobs that refit the scaler and PCA on each batch.
BATCH_SIZE = 1000

# Number of k-means clusters in the catalog.
N_CLUSTERS = 10

# K-means stops after this many iterations, or once no center moves farther than the tolerance.
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# Tracks per recommendation list.
TOP_K = 10

# Seed for random initialization and deterministic sampling.
SEED = 1
