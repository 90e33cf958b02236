"""The warehouse's layers as DataFrame transformations, shared by loads, streams and reports."""
