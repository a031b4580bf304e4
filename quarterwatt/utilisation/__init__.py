"""Reports on connector utilisation and vehicle plug-in sessions."""
