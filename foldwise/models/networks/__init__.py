"""Feed-forward networks: data-parallel training and batch scoring."""
