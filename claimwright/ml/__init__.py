"""Training, tuning, evaluating and explaining denial classifiers. Label 0 means denied."""
