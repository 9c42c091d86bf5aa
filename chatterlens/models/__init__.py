"""Models trained on posts: classification, clustering, forecasting and word embeddings."""
