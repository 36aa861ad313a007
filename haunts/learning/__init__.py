"""Models trained on check-ins. Each is saved to a folder and can be reloaded."""
