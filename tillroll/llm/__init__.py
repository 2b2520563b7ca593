"""Operations of a training-data pipeline over text, pages and conversations.

Each module holds one operator with its own general interface.  ``queries``
runs the operators over a folder of Parquet tables.  Nothing else in the
library imports this subpackage.
"""
