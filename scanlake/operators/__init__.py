"""DataFrame operators over volumes, features, splits, samples and predictions."""
