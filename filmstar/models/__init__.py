"""Models trained on the catalogue: prediction, regression, segmentation and recommendation."""
