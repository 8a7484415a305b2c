"""Statistical and machine learning models: data-driven attribution, scoring, segmentation and causal inference."""
