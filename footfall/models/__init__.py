"""Models trained on the archive: exit prediction, return prediction, user segmentation and load."""
