"""Text toxicity scoring with averaged subword embeddings and a linear softmax classifier."""
