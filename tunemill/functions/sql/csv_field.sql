-- A pattern for one field of a well-formed CSV record.
'("(?:[^"]|"")*"|[^,"\r\n]*)'
