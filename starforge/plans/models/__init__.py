"""Machine learning jobs on the movie data: forecasting, imputation, rating and clustering."""
