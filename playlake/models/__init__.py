"""Models trained on the data lake: music scenes, song similarity, recommendations, segmentation and predictions."""
